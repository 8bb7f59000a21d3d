WITH stg_clients AS (
    SELECT clientCode AS client_code, client_name, reporting_timezone, reporting_currency FROM client_settings
)
SELECT * FROM stg_clients
