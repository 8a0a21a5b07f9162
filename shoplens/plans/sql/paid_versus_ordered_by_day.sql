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
settled AS (
    SELECT order_id, settled_at, CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?')
                                      THEN TRY_CAST(amount AS DECIMAL(18,2)) END AS known
    FROM (SELECT DISTINCT * FROM payments) WHERE order_id <> ''
),
ids AS (SELECT id AS order_id FROM placed UNION SELECT order_id FROM settled),
sums AS (
    SELECT ids.order_id, any_value(placed.id) AS placed_id, any_value(total_amount) AS ordered,
           any_value(create_date) AS create_date, count(settled_at) AS settlements,
           CAST(coalesce(sum(known), 0) AS DECIMAL(28,2)) AS paid, max(settled_at) AS last_settled_at,
           count(settled_at) - count(known) AS unclear
    FROM ids LEFT JOIN placed ON placed.id = ids.order_id LEFT JOIN settled ON settled.order_id = ids.order_id
    GROUP BY ids.order_id
),
judged AS (
    SELECT *, CASE WHEN placed_id IS NULL THEN 'no_order' WHEN settlements = 0 THEN 'unpaid'
                   WHEN ordered IS NULL OR unclear > 0 THEN 'unknown' WHEN paid = ordered THEN 'paid'
                   WHEN paid < ordered THEN 'short' ELSE 'over' END AS status
    FROM sums
)
SELECT create_date, count(*) AS orders, count(*) FILTER (settlements > 0) AS settled_orders,
       CAST(sum(ordered) AS DECIMAL(28,2)) AS ordered_amount, CAST(sum(paid) AS DECIMAL(28,2)) AS paid_amount
FROM judged WHERE status <> 'no_order' GROUP BY create_date
