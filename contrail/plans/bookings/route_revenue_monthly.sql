WITH docs AS (
    SELECT DISTINCT booking_reference,
           try_cast(regexp_replace(created_at, '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) AS created,
           flights, price.currency AS currency, CAST(price.total AS DECIMAL(18,2)) AS amount
    FROM vueling_feed WHERE booking_reference IS NOT NULL
),
newest AS (SELECT booking_reference, max(created) AS newest FROM docs GROUP BY booking_reference),
latest AS (
    SELECT d.* FROM docs d JOIN newest n
      ON d.booking_reference = n.booking_reference AND d.created IS NOT DISTINCT FROM n.newest
),
keyed AS (
    SELECT created, currency, amount,
           list_min(list_transform(flights, lambda f: {'no_date': f.departure_date IS NULL, 'date': f.departure_date,
                                                  'has_origin': f.origin IS NOT NULL, 'origin': f.origin,
                                                  'has_destination': f.destination IS NOT NULL,
                                                  'destination': f.destination})) AS leg
    FROM latest WHERE amount IS NOT NULL
)
SELECT CAST(date_trunc('month', created) AS DATE) AS created_month, leg.origin AS origin,
       leg.destination AS destination, currency, count(*) AS bookings, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM keyed WHERE leg IS NOT NULL GROUP BY ALL
