WITH fields AS (SELECT split(c1, ',') AS f FROM raw.sabre_feed)
SELECT coalesce(get(f, 0), '') AS pnr,
       CASE WHEN get(f, 1) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$' THEN try_cast(get(f, 1) AS TIMESTAMP_NTZ) END AS create_date_utc,
       coalesce(get(f, 2), '') AS passenger_name,
       coalesce(get(f, 3), '') AS frequent_flyer_number,
       coalesce(get(f, 4), '') AS origin,
       coalesce(get(f, 5), '') AS destination,
       coalesce(get(f, 6), '') AS flight_number,
       CASE WHEN get(f, 7) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_cast(get(f, 7) AS DATE) END AS departuredate,
       coalesce(get(f, 8), '') AS status,
       coalesce(get(f, 9), '') AS class,
       coalesce(get(f, 10), '') AS ticketnumber
FROM fields
