WITH stg_fx AS (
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
bounds AS (SELECT currency, min(fx_month) AS lo, max(fx_month) AS hi FROM fx_monthly GROUP BY currency),
months AS (
    SELECT currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds
)
SELECT m.currency, m.month,
       (SELECT max(f.fx_month) FROM fx_monthly f WHERE f.currency = m.currency AND f.fx_month < m.month)
           AS last_quoted_month,
       CAST(date_diff('month', (SELECT max(f.fx_month) FROM fx_monthly f
                                WHERE f.currency = m.currency AND f.fx_month < m.month), m.month) AS INTEGER)
           AS months_since_quote
FROM months m
WHERE NOT EXISTS (SELECT 1 FROM fx_monthly f WHERE f.currency = m.currency AND f.fx_month = m.month)
