SELECT client_code, client_name, reporting_timezone, reporting_currency FROM staging.stage_clients
