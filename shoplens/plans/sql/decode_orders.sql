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
)
SELECT change_id, pos, executed_at, id, province_id, consignee, order_comment, consignee_tel,
       order_status, payment_way, user_id, img_url, CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(total_amount AS DECIMAL(18,2)) END AS total_amount,
       expire_time, delivery_address, create_time, operate_time, tracking_no, parent_order_id,
       out_trade_no, trade_body
FROM order_ok
