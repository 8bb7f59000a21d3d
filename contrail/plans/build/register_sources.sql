SELECT 'amadeus_feed' AS source, CAST(2 AS INTEGER) AS columns, count(*) AS rows FROM amadeus_feed
UNION ALL
SELECT 'sabre_feed' AS source, CAST(2 AS INTEGER) AS columns, count(*) AS rows FROM sabre_feed
UNION ALL
SELECT 'vueling_feed' AS source, CAST(6 AS INTEGER) AS columns, count(*) AS rows FROM vueling_feed
UNION ALL
SELECT 'renewal_events' AS source, CAST(18 AS INTEGER) AS columns, count(*) AS rows FROM renewal_events
UNION ALL
SELECT 'client_settings' AS source, CAST(4 AS INTEGER) AS columns, count(*) AS rows FROM client_settings
UNION ALL
SELECT 'fx_quotes' AS source, CAST(3 AS INTEGER) AS columns, count(*) AS rows FROM fx_quotes
UNION ALL
SELECT 'catalog_files' AS source, CAST(2 AS INTEGER) AS columns, count(*) AS rows FROM catalog_files
