WITH placed AS (
    WITH entries AS (
        SELECT * FROM db_changes
        WHERE database_name = 'shop' AND entry_type = 'ROWDATA'
        QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY change_id) = 1
    ),
    change_rows AS (
        SELECT change_id, CAST(p AS INTEGER) AS pos, executed_at, table_name, op, rows[p + 1] AS image
        FROM (SELECT *, unnest(range(len(rows))) AS p FROM entries)
    ),
    order_raw AS (
        SELECT change_id, pos, executed_at, op,
               json_extract_string(j, '$.id') AS id,
               json_extract_string(j, '$.province_id') AS province_id,
               json_extract_string(j, '$.consignee') AS consignee,
               json_extract_string(j, '$.order_comment') AS order_comment,
               json_extract_string(j, '$.consignee_tel') AS consignee_tel,
               json_extract_string(j, '$.order_status') AS order_status,
               json_extract_string(j, '$.payment_way') AS payment_way,
               json_extract_string(j, '$.user_id') AS user_id,
               json_extract_string(j, '$.img_url') AS img_url,
               json_extract_string(j, '$.total_amount') AS total_amount,
               json_extract_string(j, '$.expire_time') AS expire_time,
               json_extract_string(j, '$.delivery_address') AS delivery_address,
               json_extract_string(j, '$.create_time') AS create_time,
               json_extract_string(j, '$.operate_time') AS operate_time,
               json_extract_string(j, '$.tracking_no') AS tracking_no,
               json_extract_string(j, '$.parent_order_id') AS parent_order_id,
               json_extract_string(j, '$.out_trade_no') AS out_trade_no,
               json_extract_string(j, '$.trade_body') AS trade_body
        FROM (SELECT *, CASE WHEN json_valid(image) THEN CASE WHEN json_type(image) = 'OBJECT' THEN image END END AS j
              FROM change_rows WHERE table_name = 'order_info' AND op IN ('INSERT'))
        WHERE j IS NOT NULL
    ),
    order_ok AS (
        SELECT * FROM order_raw
        WHERE coalesce(id, '') <> '' AND (regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
    ),
    order_latest AS (
        SELECT * FROM order_ok
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY executed_at DESC, change_id DESC, pos DESC) = 1
    ),
    order_table AS (
        SELECT id, province_id, consignee, order_comment,
               CASE WHEN consignee_tel IS NOT NULL THEN substr(consignee_tel, 1, 4) || '*******' END AS consignee_tel,
               order_status, payment_way, user_id, img_url,
               CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(total_amount AS DECIMAL(18,2)) END AS total_amount,
               expire_time, delivery_address, create_time, operate_time, tracking_no, parent_order_id,
               out_trade_no, trade_body,
               split_part(create_time, ' ', 1) AS create_date,
               substr(split_part(create_time, ' ', 2), 1, 2) AS create_hour
        FROM order_latest
    )
    SELECT * FROM order_table
),
lines AS (
    SELECT * FROM (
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
    ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY executed_at DESC, change_id DESC, pos DESC) = 1
),
sold AS (
    SELECT create_date, sku_id, min(lines.sku_name) AS sku_name, count(DISTINCT placed.id) AS orders,
           CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS pieces,
           CAST(sum(CAST(order_price * sku_num AS DECIMAL(28,2))) AS DECIMAL(28,2)) AS amount
    FROM lines JOIN placed ON order_id = placed.id WHERE sku_id <> '' GROUP BY create_date, sku_id
)
SELECT *, CAST(rank() OVER (PARTITION BY create_date ORDER BY pieces DESC) AS INTEGER) AS place FROM sold
