WITH entries AS (
    SELECT * FROM db_changes
    WHERE database_name = 'shop' AND entry_type = 'ROWDATA'
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY change_id) = 1
),
change_rows AS (
    SELECT change_id, CAST(p AS INTEGER) AS pos, executed_at, table_name, op, rows[p + 1] AS image
    FROM (SELECT *, unnest(range(len(rows))) AS p FROM entries)
),
line_raw AS (
    SELECT change_id, pos, executed_at, op,
           json_extract_string(j, '$.id') AS id,
           json_extract_string(j, '$.order_id') AS order_id,
           json_extract_string(j, '$.sku_id') AS sku_id,
           json_extract_string(j, '$.sku_name') AS sku_name,
           json_extract_string(j, '$.img_url') AS img_url,
           json_extract_string(j, '$.order_price') AS order_price,
           json_extract_string(j, '$.sku_num') AS sku_num,
           json_extract_string(j, '$.create_time') AS create_time
    FROM (SELECT *, CASE WHEN json_valid(image) THEN CASE WHEN json_type(image) = 'OBJECT' THEN image END END AS j
          FROM change_rows WHERE table_name = 'order_detail' AND op IN ('INSERT'))
    WHERE j IS NOT NULL
),
line_ok AS (
    SELECT * FROM line_raw WHERE coalesce(id, '') <> '' AND coalesce(order_id, '') <> ''
)
SELECT change_id, pos, executed_at, id, order_id, sku_id, sku_name, img_url,
       CASE WHEN regexp_full_match(order_price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(order_price AS DECIMAL(18,2)) END AS order_price,
       CASE WHEN regexp_full_match(sku_num, '-?[0-9]+') THEN TRY_CAST(sku_num AS INTEGER) END AS sku_num,
       create_time
FROM line_ok
