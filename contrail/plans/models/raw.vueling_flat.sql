WITH passengers AS (SELECT *, explode(passengers) AS p FROM raw.vueling_feed),
     legs AS (SELECT *, explode(flights) AS f FROM passengers)
SELECT booking_reference,
       try_cast(created_at AS TIMESTAMP_NTZ) AS creation_date,
       p.name AS pax_name,
       p.type AS pax_type,
       f.origin AS dep_stn,
       f.destination AS arr_stn,
       f.flight_number AS flight_num,
       CASE WHEN f.departure_date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_cast(f.departure_date AS DATE) END AS dep_date,
       price.currency AS currency,
       price.total AS price_total
FROM legs
