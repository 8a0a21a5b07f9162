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
),
line_latest AS (
    SELECT * FROM line_ok
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY executed_at DESC, change_id DESC, pos DESC) = 1
),
user_raw AS (
    SELECT change_id, pos, executed_at, op,
           json_extract_string(j, '$.id') AS id,
           json_extract_string(j, '$.login_name') AS login_name,
           json_extract_string(j, '$.nick_name') AS nick_name,
           json_extract_string(j, '$.name') AS name,
           json_extract_string(j, '$.phone_num') AS phone_num,
           json_extract_string(j, '$.email') AS email,
           json_extract_string(j, '$.user_level') AS user_level,
           json_extract_string(j, '$.birthday') AS birthday,
           json_extract_string(j, '$.gender') AS gender,
           json_extract_string(j, '$.create_time') AS create_time,
           json_extract_string(j, '$.operate_time') AS operate_time
    FROM (SELECT *, CASE WHEN json_valid(image) THEN CASE WHEN json_type(image) = 'OBJECT' THEN image END END AS j
          FROM change_rows WHERE table_name = 'user_info' AND op IN ('INSERT', 'UPDATE'))
    WHERE j IS NOT NULL
),
user_ok AS (
    SELECT * FROM user_raw WHERE coalesce(id, '') <> ''
),
user_latest AS (
    SELECT * FROM user_ok
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY executed_at DESC, change_id DESC, pos DESC) = 1
),
pairs AS (
    SELECT l.id AS order_detail_id, o.id AS order_id, o.order_status, o.create_time, o.user_id,
           l.sku_id, l.sku_name, CASE WHEN regexp_full_match(l.order_price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(l.order_price AS DECIMAL(18,2)) END AS sku_price,
           split_part(o.create_time, ' ', 1) AS dt
    FROM line_latest l JOIN order_latest o ON l.order_id = o.id
    WHERE abs((epoch_us(l.executed_at) // 1000) - (epoch_us(o.executed_at) // 1000)) <= 3600000
),
sales AS (
    SELECT p.order_detail_id, p.order_id, p.order_status, p.create_time, p.user_id, p.sku_id,
           u.gender AS user_gender,
           coalesce(CAST(trunc(datediff('day', CASE WHEN regexp_full_match(u.birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(u.birthday, '%Y-%m-%d') AS DATE) END, CAST(p.dt AS DATE)) / 365) AS INTEGER), 0) AS user_age,
           u.user_level, p.sku_price, p.sku_name, p.dt
    FROM pairs p LEFT JOIN user_latest u ON p.user_id = u.id
),
requests AS (
    SELECT request_id, dt, page_no, page_size,
           list_distinct(coalesce(regexp_extract_all(regexp_replace(lower(keyword), '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+'), []::VARCHAR[])) AS kw
    FROM search_requests
    WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL
      AND page_no >= 1 AND page_size >= 1
),
hits AS (
    SELECT r.request_id, s.order_detail_id, s.user_gender, s.user_age
    FROM requests r JOIN sales s ON s.dt = r.dt
    WHERE len(r.kw) > 0 AND list_has_all(regexp_extract_all(regexp_replace(lower(s.sku_name), '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+'), r.kw)
),
stats AS (
    SELECT r.request_id, r.page_no, r.page_size, count(h.order_detail_id) AS total,
           count(h.order_detail_id) FILTER (WHERE h.user_gender = 'M') AS m,
           count(h.order_detail_id) FILTER (WHERE h.user_gender = 'F') AS f,
           count(h.order_detail_id) FILTER (WHERE h.user_age < 20) AS b1,
           count(h.order_detail_id) FILTER (WHERE h.user_age BETWEEN 20 AND 30) AS b2,
           count(h.order_detail_id) FILTER (WHERE h.user_age > 30) AS b3
    FROM requests r LEFT JOIN hits h ON h.request_id = r.request_id
    GROUP BY r.request_id, r.page_no, r.page_size
)
SELECT request_id, 'under_20' AS name, CASE WHEN total > 0 THEN floor(b1 * 1000.0 / total + 0.5) / 10.0 ELSE 0.0 END AS pct FROM stats
UNION ALL SELECT request_id, '20_to_30', CASE WHEN total > 0 THEN floor(b2 * 1000.0 / total + 0.5) / 10.0 ELSE 0.0 END FROM stats
UNION ALL SELECT request_id, 'over_30', CASE WHEN total > 0 THEN floor(b3 * 1000.0 / total + 0.5) / 10.0 ELSE 0.0 END FROM stats
