SELECT
    seller_id,
    seller_zip_code_prefix,
    lower(regexp_replace(seller_city,
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS seller_city,
    upper(regexp_replace(seller_state,
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')) AS seller_state
FROM raw_sellers
WHERE seller_id <> ''
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY source_row) = 1
