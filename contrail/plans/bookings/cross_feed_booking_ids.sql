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
),
sabre_flat AS (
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
),
vueling_pax AS (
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
),
staged AS (
    SELECT record_locator AS booking_id, creation_date AS booking_created_at, pax_name AS passenger_name,
           pax_type AS passenger_type, dep_stn AS origin, arr_stn AS destination, flight_num AS flight_number,
           dep_date AS departure_date, booking_sts AS status, fare_basis, tkt_number AS ticket_number,
           CAST(NULL AS VARCHAR) AS class, CAST(NULL AS VARCHAR) AS currency, CAST(NULL AS DOUBLE) AS price_total,
           'Amadeus' AS source_system
    FROM amadeus_flat
    UNION ALL
    SELECT pnr, create_date_utc, passenger_name, NULL, origin, destination, flight_number, departuredate,
           status, NULL, ticketnumber, class, NULL, NULL, 'Sabre'
    FROM sabre_flat
    UNION ALL
    SELECT booking_reference, creation_date, pax_name, pax_type, dep_stn, arr_stn, flight_num, dep_date,
           NULL, NULL, NULL, NULL, currency, price_total, 'Vueling'
    FROM vueling_flat
)
SELECT booking_id, count(DISTINCT source_system) AS sources,
       list_sort(list(DISTINCT source_system)) AS source_list, count(*) AS rows
FROM staged WHERE booking_id IS NOT NULL AND booking_id <> ''
GROUP BY booking_id HAVING count(DISTINCT source_system) >= 2
