WITH stg_clients AS (
    SELECT clientCode AS client_code, client_name, reporting_timezone, reporting_currency FROM client_settings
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
)
SELECT e.event_id, e.client_code, c.client_name, c.reporting_timezone, c.reporting_currency,
       e.currency_native, e.amount_native, e.is_success
FROM stg_events e LEFT JOIN stg_clients c ON e.client_code = c.client_code
