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
SELECT * FROM vueling_flat
