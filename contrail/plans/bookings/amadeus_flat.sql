WITH amadeus_flat AS (
    SELECT split_part(c1, ',', 1) AS record_locator,
           try_strptime(split_part(c1, ',', 2), '%Y-%m-%d %H:%M:%S') AS creation_date,
           split_part(c1, ',', 3) AS pax_type,
           split_part(c1, ',', 4) AS pax_name,
           split_part(c1, ',', 5) AS dep_stn,
           split_part(c1, ',', 6) AS arr_stn,
           split_part(c1, ',', 7) AS flight_num,
           CAST(try_strptime(split_part(c1, ',', 8), '%Y-%m-%d') AS DATE) AS dep_date,
           split_part(c1, ',', 9) AS booking_sts,
           split_part(c1, ',', 10) AS fare_basis,
           split_part(c1, ',', 11) AS tkt_number
    FROM amadeus_feed
)
SELECT * FROM amadeus_flat
