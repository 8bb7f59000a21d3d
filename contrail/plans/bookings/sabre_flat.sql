WITH sabre_flat AS (
    SELECT split_part(c1, ',', 1) AS pnr,
           try_strptime(split_part(c1, ',', 2), '%Y-%m-%d %H:%M:%S') AS create_date_utc,
           split_part(c1, ',', 3) AS passenger_name,
           split_part(c1, ',', 4) AS frequent_flyer_number,
           split_part(c1, ',', 5) AS origin,
           split_part(c1, ',', 6) AS destination,
           split_part(c1, ',', 7) AS flight_number,
           CAST(try_strptime(split_part(c1, ',', 8), '%Y-%m-%d') AS DATE) AS departuredate,
           split_part(c1, ',', 9) AS status,
           split_part(c1, ',', 10) AS class,
           split_part(c1, ',', 11) AS ticketnumber
    FROM sabre_feed
)
SELECT * FROM sabre_flat
