WITH split AS (
    SELECT DISTINCT file_name, line_no,
        list_transform(
            string_split(regexp_replace(line, '\r$', ''), ','),
            lambda field: regexp_replace(field, '^"(.*)"$', '\1')
        ) AS f
    FROM item_export_lines WHERE line_no <> 1
),
checked AS (
    SELECT file_name, line_no, if(
        len(f) = 6
        AND regexp_full_match(f[1], '[0-9a-f]{32}')
        AND regexp_full_match(f[2], '[0-9]{1,9}')
        AND regexp_full_match(f[3], '[0-9a-f]{32}')
        AND regexp_full_match(f[4], '[0-9a-f]{32}')
        AND (f[5] = '' OR regexp_full_match(f[5], '-?[0-9]{1,10}(\.[0-9][0-9]?)?'))
        AND (f[6] = '' OR regexp_full_match(f[6], '-?[0-9]{1,10}(\.[0-9][0-9]?)?')),
        f, NULL
    ) AS f
    FROM split
)
SELECT file_name, line_no,
    CASE
        WHEN f IS NULL THEN 'malformed'
        WHEN f[5] = '' THEN 'missing_price'
        WHEN f[5]::DECIMAL(12,2) <= 0 THEN 'non_positive_price'
        ELSE 'loaded'
    END AS outcome,
    f[1] AS order_id, f[2]::INT AS order_item_id, f[3] AS product_id, f[4] AS seller_id,
    nullif(f[5], '')::DECIMAL(12,2) AS price, nullif(f[6], '')::DECIMAL(12,2) AS freight_value
FROM checked
