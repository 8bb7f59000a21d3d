WITH renewals AS (
  SELECT e.*, c.client_name, c.reporting_timezone, c.reporting_currency,
         trunc(coalesce(e.quota_from_date, e.paid_from_date, e.invoice_date,
                        to_date(convert_timezone('UTC', c.reporting_timezone, e.event_ts_utc))), 'month') AS recognition_month,
         CASE WHEN e.billing_period_hint IN ('MONTHLY', 'QUARTERLY', 'ANNUAL') THEN e.billing_period_hint
              WHEN datediff(e.quota_to_date, e.quota_from_date) BETWEEN 80 AND 100 THEN 'QUARTERLY'
              WHEN datediff(e.quota_to_date, e.quota_from_date) BETWEEN 360 AND 370 THEN 'ANNUAL'
              ELSE 'MONTHLY' END AS billing_period
  FROM staging.stage_subscription_events e LEFT JOIN staging.stage_clients c ON e.client_code = c.client_code
  WHERE e.is_success),
valued AS (
  SELECT *, CAST(amount_native / CAST(CASE billing_period WHEN 'QUARTERLY' THEN 3 WHEN 'ANNUAL' THEN 12 ELSE 1 END AS DECIMAL(2,0))
                 AS DECIMAL(18,6)) AS mrr_native
  FROM renewals)
SELECT v.client_code, v.client_name, v.reporting_currency, v.reporting_timezone, v.subscription_id, v.invoice_id,
       v.base_product, v.billing_period, v.recognition_month, v.currency_native, v.amount_native, v.mrr_native,
       CAST(v.mrr_native * n.eur_per_unit AS DECIMAL(28,6)) AS mrr_eur,
       CASE WHEN r.eur_per_unit > 0 THEN CAST(CAST(v.mrr_native * n.eur_per_unit AS DECIMAL(38,12)) / r.eur_per_unit AS DECIMAL(28,6))
            END AS mrr_reporting_currency,
       n.eur_per_unit AS eur_per_unit_native, r.eur_per_unit AS eur_per_unit_reporting
FROM valued v
LEFT JOIN staging.monthly_fx_rates n ON n.currency = v.currency_native AND n.fx_month = v.recognition_month
LEFT JOIN staging.monthly_fx_rates r ON r.currency = v.reporting_currency AND r.fx_month = v.recognition_month
