WITH lines AS (
    SELECT 'Amadeus' AS source_system, 4 AS name_at, string_split(c1, ',') AS f FROM amadeus_feed
    UNION ALL
    SELECT 'Sabre', 3, string_split(c1, ',') FROM sabre_feed
),
-- text after the name counts from the end of the line, which surplus commas don't move
mended AS (
    SELECT source_system,
           list_concat(f[1:name_at - 1], [array_to_string(f[name_at:name_at + greatest(len(f) - 11, 0)], ',')],
                       f[name_at + greatest(len(f) - 11, 0) + 1:]) AS f
    FROM lines
),
latest AS (
    SELECT * FROM (
        SELECT *, try_cast(regexp_replace(created_at, '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) AS created FROM vueling_feed)
    QUALIFY row_number() OVER (PARTITION BY booking_reference ORDER BY created DESC NULLS LAST, file_name DESC NULLS LAST,
                               price.total DESC NULLS LAST, price.currency DESC NULLS LAST) = 1
),
people AS (SELECT booking_reference, created, price, flights, unnest(passengers) AS p FROM latest),
legs AS (SELECT booking_reference, created, price, p, unnest(flights) AS l FROM people),
staged AS (
    SELECT f[1] AS booking_id, f[2] AS created_text, NULL::TIMESTAMP AS created, f[4] AS passenger_name, f[3] AS passenger_type, f[5] AS origin,
           f[6] AS destination, f[7] AS flight_number, f[8] AS departure, f[9] AS status, f[10] AS fare_basis, f[11] AS ticket_number,
           NULL AS class, NULL AS currency, NULL::DOUBLE AS price_total, source_system
    FROM mended WHERE source_system = 'Amadeus'
    UNION ALL
    SELECT f[1], f[2], NULL, f[3], NULL, f[5], f[6], f[7], f[8], f[9], NULL, f[11], f[10], NULL, NULL, source_system
    FROM mended WHERE source_system = 'Sabre'
    UNION ALL
    SELECT booking_reference, NULL, created, p.name, p.type, l.origin, l.destination, l.flight_number, l.departure_date, NULL, NULL, NULL, NULL,
           price.currency, price.total, 'Vueling'
    FROM legs
),
texts AS (
    SELECT coalesce(created, try_strptime(created_text, '%Y-%m-%d %H:%M:%S')) AS booking_created_at,
           CAST(coalesce(try_strptime(departure, '%Y-%m-%d'), try_strptime(departure, '%d/%m/%Y')) AS DATE) AS departure_date, price_total, source_system,
           CASE WHEN lower(trim(COLUMNS(['booking_id', 'passenger_name', 'passenger_type', 'origin', 'destination', 'flight_number', 'status', 'fare_basis',
                                         'ticket_number', 'class', 'currency']))) NOT IN ('', 'null') THEN trim(COLUMNS(['booking_id', 'passenger_name',
                                         'passenger_type', 'origin', 'destination', 'flight_number', 'status', 'fare_basis', 'ticket_number', 'class', 'currency'])) END
    FROM staged
)
SELECT DISTINCT booking_id, booking_created_at, passenger_name,
       CASE WHEN lower(passenger_type) IN ('a', 'adt', 'adult') THEN 'adult' WHEN lower(passenger_type) IN ('c', 'child') THEN 'child'
            WHEN lower(passenger_type) IN ('i', 'infant') THEN 'infant' ELSE passenger_type END AS passenger_type,
       upper(origin) AS origin, upper(destination) AS destination, flight_number, departure_date, status, fare_basis, ticket_number, class,
       upper(currency) AS currency, price_total, source_system
FROM texts
WHERE booking_id IS NOT NULL AND passenger_name IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL AND flight_number IS NOT NULL
  AND departure_date IS NOT NULL
