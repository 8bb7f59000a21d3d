WITH stg_events AS (
    SELECT eventId AS event_id, event AS event_name, lower(success) = 'true' AS is_success,
           clientCode AS client_code, subscriptionId AS subscription_id, invoiceId AS invoice_id,
           currency AS currency_native, try_cast(amount AS DECIMAL(18,2)) AS amount_native,
           timezone('UTC', try_strptime(eventDateTime, '%d/%b/%Y:%H:%M:%S %z')) AS event_ts_utc,
           try_cast(invoiceDate AS DATE) AS invoice_date, try_cast(paidFromDate AS DATE) AS paid_from_date,
           try_cast(quotaFromDate AS DATE) AS quota_from_date, try_cast(quotaToDate AS DATE) AS quota_to_date,
           upper(coalesce(billingPeriod, '')) AS billing_period_hint, baseProduct AS base_product, phase, hub,
           file_name
    FROM renewal_events
)
SELECT event_id, billing_period_hint, CAST(quota_to_date - quota_from_date AS INTEGER) AS span_days,
       CASE WHEN billing_period_hint IN ('MONTHLY', 'QUARTERLY', 'ANNUAL') THEN billing_period_hint
            WHEN quota_to_date - quota_from_date BETWEEN 80 AND 100 THEN 'QUARTERLY'
            WHEN quota_to_date - quota_from_date BETWEEN 360 AND 370 THEN 'ANNUAL'
            ELSE 'MONTHLY' END AS billing_period
FROM stg_events
