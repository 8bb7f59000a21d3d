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
),
dim AS (
    SELECT booking_id, source_system, md5(source_system || '|' || booking_id) AS booking_sk
    FROM staged GROUP BY booking_id, source_system
),
stg_clients AS (
    SELECT clientCode AS client_code, client_name, reporting_timezone, reporting_currency FROM client_settings
),
stg_fx AS (
    SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS rate_date, currency,
           try_cast(eur_per_unit AS DECIMAL(18,6)) AS eur_per_unit
    FROM fx_quotes
    WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL
),
fx_ranked AS (
    SELECT currency, CAST(date_trunc('month', rate_date) AS DATE) AS fx_month, eur_per_unit,
           row_number() OVER (PARTITION BY currency, date_trunc('month', rate_date)
                              ORDER BY rate_date DESC, eur_per_unit DESC NULLS LAST) AS rn
    FROM stg_fx
),
fx_monthly AS (
    SELECT currency, fx_month, eur_per_unit FROM fx_ranked WHERE rn = 1
),
stg_events AS (
    SELECT eventId AS event_id, event AS event_name, lower(success) = 'true' AS is_success,
           clientCode AS client_code, subscriptionId AS subscription_id, invoiceId AS invoice_id,
           currency AS currency_native, try_cast(amount AS DECIMAL(18,2)) AS amount_native,
           timezone('UTC', try_strptime(eventDateTime, '%d/%b/%Y:%H:%M:%S %z')) AS event_ts_utc,
           try_cast(invoiceDate AS DATE) AS invoice_date, try_cast(paidFromDate AS DATE) AS paid_from_date,
           try_cast(quotaFromDate AS DATE) AS quota_from_date, try_cast(quotaToDate AS DATE) AS quota_to_date,
           upper(coalesce(billingPeriod, '')) AS billing_period_hint, baseProduct AS base_product, phase, hub,
           file_name
    FROM renewal_events
),
enriched AS (
    SELECT e.*, c.client_name, c.reporting_timezone, c.reporting_currency
    FROM stg_events e LEFT JOIN stg_clients c ON e.client_code = c.client_code
    WHERE e.is_success
),
recognised AS (
    SELECT *, coalesce(quota_from_date, paid_from_date, invoice_date,
                       CAST(timezone(reporting_timezone, timezone('UTC', event_ts_utc)) AS DATE)) AS recognition_date
    FROM enriched
),
periods AS (
    SELECT *, CAST(date_trunc('month', recognition_date) AS DATE) AS recognition_month,
           CASE WHEN billing_period_hint IN ('MONTHLY', 'QUARTERLY', 'ANNUAL') THEN billing_period_hint
                WHEN quota_to_date - quota_from_date BETWEEN 80 AND 100 THEN 'QUARTERLY'
                WHEN quota_to_date - quota_from_date BETWEEN 360 AND 370 THEN 'ANNUAL'
                ELSE 'MONTHLY' END AS billing_period
    FROM recognised
),
amounts AS (
    SELECT *, CAST(amount_native * 100 AS HUGEINT) * 10000 AS amount_u6,
           CASE billing_period WHEN 'QUARTERLY' THEN 3 WHEN 'ANNUAL' THEN 12 ELSE 1 END AS months
    FROM periods
),
monthly AS (
    SELECT *, sign(amount_u6) * ((2 * abs(amount_u6) + months) // (2 * months)) AS mrr_native_u6 FROM amounts
),
with_rates AS (
    SELECT m.*, n.eur_per_unit AS eur_per_unit_native, r.eur_per_unit AS eur_per_unit_reporting
    FROM monthly m
    LEFT JOIN fx_monthly n ON n.currency = m.currency_native AND n.fx_month = m.recognition_month
    LEFT JOIN fx_monthly r ON r.currency = m.reporting_currency AND r.fx_month = m.recognition_month
),
products AS (
    SELECT *, mrr_native_u6 * CAST(eur_per_unit_native * 1000000 AS HUGEINT) AS product_u12,
           CAST(eur_per_unit_reporting * 1000000 AS HUGEINT) AS reporting_u6
    FROM with_rates
),
converted AS (
    SELECT *,
           CAST(CAST(mrr_native_u6 AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS mrr_native,
           CAST(CAST(sign(product_u12) * ((abs(product_u12) + 500000) // 1000000) AS DECIMAL(31,0))
                * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(28,6)) AS mrr_eur,
           CASE WHEN reporting_u6 > 0 THEN
               CAST(CAST(sign(product_u12) * ((2 * abs(product_u12) + reporting_u6) // (2 * reporting_u6))
                         AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(28,6)) END
               AS mrr_reporting_currency
    FROM products
),
fact AS (
    SELECT client_code, client_name, reporting_currency, reporting_timezone, subscription_id, invoice_id, base_product, billing_period, recognition_month, currency_native, amount_native, mrr_native, mrr_eur, mrr_reporting_currency, eur_per_unit_native, eur_per_unit_reporting, file_name FROM converted
),
client_monthly AS (
    SELECT client_code, client_name, reporting_currency, recognition_month, sum(mrr_reporting_currency) AS m
    FROM fact GROUP BY ALL
),
consolidated AS (SELECT recognition_month, sum(mrr_eur) AS m FROM fact GROUP BY ALL),
routes AS (
    SELECT source_system, origin, destination, count(*) AS segments,
           count(DISTINCT booking_id) AS bookings, count(DISTINCT passenger_name) AS passengers
    FROM staged GROUP BY ALL
)
SELECT 'stage_bookings' AS model, 'table' AS kind, count(*) AS rows FROM staged
UNION ALL
SELECT 'stage_clients' AS model, 'table' AS kind, count(*) AS rows FROM stg_clients
UNION ALL
SELECT 'stage_fx_rates' AS model, 'table' AS kind, count(*) AS rows FROM stg_fx
UNION ALL
SELECT 'monthly_fx_rates' AS model, 'table' AS kind, count(*) AS rows FROM fx_monthly
UNION ALL
SELECT 'stage_subscription_events' AS model, 'table' AS kind, count(*) AS rows FROM stg_events
UNION ALL
SELECT 'booking_dimension' AS model, 'table' AS kind, count(*) AS rows FROM dim
UNION ALL
SELECT 'route_summary' AS model, 'view' AS kind, count(*) AS rows FROM routes
UNION ALL
SELECT 'client_dimension' AS model, 'view' AS kind, count(*) AS rows FROM stg_clients
UNION ALL
SELECT 'mrr_fact' AS model, 'view' AS kind, count(*) AS rows FROM fact
UNION ALL
SELECT 'client_mrr_monthly' AS model, 'view' AS kind, count(*) AS rows FROM client_monthly
UNION ALL
SELECT 'consolidated_mrr_monthly_eur' AS model, 'view' AS kind, count(*) AS rows FROM consolidated
