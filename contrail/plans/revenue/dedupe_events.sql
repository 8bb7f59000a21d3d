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
),
ranked_events AS (
    SELECT *, row_number() OVER (
               PARTITION BY event_id
               ORDER BY file_name DESC, event_name DESC NULLS LAST, is_success DESC NULLS LAST,
                        client_code DESC NULLS LAST, subscription_id DESC NULLS LAST, invoice_id DESC NULLS LAST,
                        currency_native DESC NULLS LAST, amount_native DESC NULLS LAST,
                        event_ts_utc DESC NULLS LAST, invoice_date DESC NULLS LAST, paid_from_date DESC NULLS LAST,
                        quota_from_date DESC NULLS LAST, quota_to_date DESC NULLS LAST,
                        billing_period_hint DESC NULLS LAST, base_product DESC NULLS LAST, phase DESC NULLS LAST,
                        hub DESC NULLS LAST) AS rn
    FROM stg_events WHERE event_id IS NOT NULL
),
deduped AS (SELECT event_id, event_name, is_success, client_code, subscription_id, invoice_id, currency_native, amount_native, event_ts_utc, invoice_date, paid_from_date, quota_from_date, quota_to_date, billing_period_hint, base_product, phase, hub FROM ranked_events WHERE rn = 1)
SELECT * FROM deduped
