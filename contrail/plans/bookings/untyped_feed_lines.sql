WITH lines AS (
    SELECT 'amadeus' AS feed, file_name, c1 FROM amadeus_feed
    UNION ALL
    SELECT 'sabre', file_name, c1 FROM sabre_feed
),
checked AS (
    SELECT feed, file_name, c1,
           CAST(length(c1) - length(replace(c1, ',', '')) + 1 AS INTEGER) AS fields,
           CASE WHEN length(c1) - length(replace(c1, ',', '')) <> 10 THEN 'field_count'
                WHEN try_strptime(split_part(c1, ',', 2), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_timestamp'
                WHEN try_strptime(split_part(c1, ',', 8), '%Y-%m-%d') IS NULL THEN 'bad_date'
           END AS reason
    FROM lines
)
SELECT * FROM checked WHERE reason IS NOT NULL
