SELECT recognition_month, CAST(sum(mrr_eur) AS DECIMAL(38,6)) AS mrr_eur FROM analytics.mrr_fact GROUP BY recognition_month
