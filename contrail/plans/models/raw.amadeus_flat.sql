WITH fields AS (SELECT split(c1, ',') AS f FROM raw.amadeus_feed)
SELECT coalesce(get(f, 0), '') AS record_locator,
       CASE WHEN get(f, 1) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$' THEN try_cast(get(f, 1) AS TIMESTAMP_NTZ) END AS creation_date,
       coalesce(get(f, 2), '') AS pax_type,
       coalesce(get(f, 3), '') AS pax_name,
       coalesce(get(f, 4), '') AS dep_stn,
       coalesce(get(f, 5), '') AS arr_stn,
       coalesce(get(f, 6), '') AS flight_num,
       CASE WHEN get(f, 7) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_cast(get(f, 7) AS DATE) END AS dep_date,
       coalesce(get(f, 8), '') AS booking_sts,
       coalesce(get(f, 9), '') AS fare_basis,
       coalesce(get(f, 10), '') AS tkt_number
FROM fields
