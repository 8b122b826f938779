SELECT
    customer_id,
    customer_unique_id,
    customer_zip_code_prefix,
    lower(regexp_replace(customer_city,
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS customer_city,
    upper(regexp_replace(customer_state,
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS customer_state
FROM raw_customers
WHERE customer_id <> ''
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_row) = 1
