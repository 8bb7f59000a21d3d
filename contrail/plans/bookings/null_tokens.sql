WITH vueling_pax AS (
    SELECT booking_reference, created_at, price, flights, unnest(passengers) AS p FROM vueling_feed
),
vueling_legs AS (
    SELECT booking_reference, created_at, price, p, unnest(flights) AS f FROM vueling_pax
),
vueling_flat AS (
    SELECT booking_reference,
           try_cast(regexp_replace(created_at, '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) AS creation_date,
           p.name AS pax_name, p.type AS pax_type,
           f.origin AS dep_stn, f.destination AS arr_stn, f.flight_number AS flight_num,
           CAST(try_strptime(f.departure_date, '%Y-%m-%d') AS DATE) AS dep_date,
           price.currency AS currency, CAST(price.total AS DOUBLE) AS price_total
    FROM vueling_legs
)
SELECT CASE WHEN lower(booking_reference) = 'null' THEN NULL ELSE booking_reference END AS booking_reference,
       creation_date,
       CASE WHEN lower(pax_name) = 'null' THEN NULL ELSE pax_name END AS pax_name,
       CASE WHEN lower(pax_type) = 'null' THEN NULL ELSE pax_type END AS pax_type,
       CASE WHEN lower(dep_stn) = 'null' THEN NULL ELSE dep_stn END AS dep_stn,
       CASE WHEN lower(arr_stn) = 'null' THEN NULL ELSE arr_stn END AS arr_stn,
       CASE WHEN lower(flight_num) = 'null' THEN NULL ELSE flight_num END AS flight_num,
       dep_date,
       CASE WHEN lower(currency) = 'null' THEN NULL ELSE currency END AS currency,
       price_total
FROM vueling_flat
