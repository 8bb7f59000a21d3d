SELECT client_code, client_name, reporting_currency, recognition_month,
       CAST(sum(mrr_reporting_currency) AS DECIMAL(38,6)) AS mrr_reporting_currency
FROM analytics.mrr_fact
GROUP BY client_code, client_name, reporting_currency, recognition_month
