WITH stg_clients AS (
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
monthly_client AS (
    SELECT client_code, client_name, reporting_currency, recognition_month,
           CAST(sum(mrr_reporting_currency) AS DECIMAL(38,6)) AS mrr_reporting_currency
    FROM fact GROUP BY ALL
),
kept AS (SELECT * FROM monthly_client WHERE client_code IS NOT NULL AND recognition_month IS NOT NULL)
SELECT k.client_code, k.client_name, k.reporting_currency, k.recognition_month, k.mrr_reporting_currency,
       p.mrr_reporting_currency AS previous_mrr,
       CAST(k.mrr_reporting_currency - p.mrr_reporting_currency AS DECIMAL(38,6)) AS change
FROM kept k LEFT JOIN kept p
  ON p.client_code = k.client_code AND p.client_name IS NOT DISTINCT FROM k.client_name
 AND p.reporting_currency IS NOT DISTINCT FROM k.reporting_currency
 AND p.recognition_month = CAST(k.recognition_month - INTERVAL 1 MONTH AS DATE)
