WITH days AS (
    WITH logs AS (
        SELECT log_id, received_at, body,
               (epoch_us(received_at) // 1000) AS ts,
               strftime(make_timestamp((epoch_us(received_at) // 1000) * 1000), '%Y-%m-%d') AS logDate,
               strftime(make_timestamp((epoch_us(received_at) // 1000) * 1000), '%H') AS logHour,
               json_extract_string(j, '$.type') AS type,
               json_extract_string(j, '$.mid') AS mid,
               json_extract_string(j, '$.uid') AS uid,
               json_extract_string(j, '$.appid') AS appid,
               json_extract_string(j, '$.area') AS area,
               json_extract_string(j, '$.os') AS os,
               json_extract_string(j, '$.ch') AS ch,
               json_extract_string(j, '$.vs') AS vs,
               json_extract_string(j, '$.evid') AS evid,
               json_extract_string(j, '$.pgid') AS pgid,
               json_extract_string(j, '$.npgid') AS npgid,
               json_extract_string(j, '$.itemid') AS itemid
        FROM (SELECT log_id, received_at, body,
                     CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
              FROM (SELECT DISTINCT log_id, received_at, body FROM app_logs))
        WHERE j IS NOT NULL
    ),
    startups AS (
        SELECT * FROM logs WHERE type = 'startup' AND mid IS NOT NULL
    ),
    first_launch AS (
        SELECT * FROM startups
        QUALIFY row_number() OVER (PARTITION BY logDate, mid ORDER BY ts, log_id) = 1
    ),
    entries AS (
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
    ),
    dau_day AS (SELECT logDate AS date, count(*) AS dau FROM first_launch GROUP BY logDate),
    new_day AS (SELECT first_day AS date, count(*) AS new_mid FROM
                (SELECT mid, min(logDate) AS first_day FROM startups GROUP BY mid) GROUP BY first_day),
    amount_day AS (SELECT create_date AS date, sum(total_amount) AS order_amount FROM order_table GROUP BY create_date),
    totals AS (
        SELECT coalesce(d.date, n.date, a.date) AS date, coalesce(d.dau, 0) AS dau,
               coalesce(n.new_mid, 0) AS new_mid, CAST(a.order_amount AS DECIMAL(28,2)) AS order_amount
        FROM dau_day d FULL OUTER JOIN new_day n ON d.date = n.date
             FULL OUTER JOIN amount_day a ON coalesce(d.date, n.date) = a.date
    )
    SELECT date, dau, new_mid, order_amount FROM totals
),
hours AS (
    WITH logs AS (
        SELECT log_id, received_at, body,
               (epoch_us(received_at) // 1000) AS ts,
               strftime(make_timestamp((epoch_us(received_at) // 1000) * 1000), '%Y-%m-%d') AS logDate,
               strftime(make_timestamp((epoch_us(received_at) // 1000) * 1000), '%H') AS logHour,
               json_extract_string(j, '$.type') AS type,
               json_extract_string(j, '$.mid') AS mid,
               json_extract_string(j, '$.uid') AS uid,
               json_extract_string(j, '$.appid') AS appid,
               json_extract_string(j, '$.area') AS area,
               json_extract_string(j, '$.os') AS os,
               json_extract_string(j, '$.ch') AS ch,
               json_extract_string(j, '$.vs') AS vs,
               json_extract_string(j, '$.evid') AS evid,
               json_extract_string(j, '$.pgid') AS pgid,
               json_extract_string(j, '$.npgid') AS npgid,
               json_extract_string(j, '$.itemid') AS itemid
        FROM (SELECT log_id, received_at, body,
                     CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
              FROM (SELECT DISTINCT log_id, received_at, body FROM app_logs))
        WHERE j IS NOT NULL
    ),
    startups AS (
        SELECT * FROM logs WHERE type = 'startup' AND mid IS NOT NULL
    ),
    first_launch AS (
        SELECT * FROM startups
        QUALIFY row_number() OVER (PARTITION BY logDate, mid ORDER BY ts, log_id) = 1
    ),
    entries AS (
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
    ),
    dau_day AS (SELECT logDate AS date, count(*) AS dau FROM first_launch GROUP BY logDate),
    new_day AS (SELECT first_day AS date, count(*) AS new_mid FROM
                (SELECT mid, min(logDate) AS first_day FROM startups GROUP BY mid) GROUP BY first_day),
    amount_day AS (SELECT create_date AS date, sum(total_amount) AS order_amount FROM order_table GROUP BY create_date),
    totals AS (
        SELECT coalesce(d.date, n.date, a.date) AS date, coalesce(d.dau, 0) AS dau,
               coalesce(n.new_mid, 0) AS new_mid, CAST(a.order_amount AS DECIMAL(28,2)) AS order_amount
        FROM dau_day d FULL OUTER JOIN new_day n ON d.date = n.date
             FULL OUTER JOIN amount_day a ON coalesce(d.date, n.date) = a.date
    ),
    hour_values AS (
        SELECT logDate AS date, 'dau' AS metric, logHour AS hour, CAST(count(*) AS DOUBLE) AS value
        FROM first_launch GROUP BY logDate, logHour
        UNION ALL
        SELECT create_date, 'order_amount', create_hour, CAST(sum(total_amount) AS DOUBLE)
        FROM order_table GROUP BY create_date, create_hour
    ),
    hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) AS t(h)),
    metrics AS (SELECT unnest(['dau', 'order_amount']) AS metric)
    SELECT d.date, m.metric, h.hour, coalesce(t.value, 0.0) AS today, coalesce(y.value, 0.0) AS yesterday
    FROM (SELECT date FROM totals) d CROSS JOIN metrics m CROSS JOIN hours h
    LEFT JOIN hour_values t ON t.metric = m.metric AND t.hour = h.hour AND t.date = d.date
    LEFT JOIN hour_values y ON y.metric = m.metric AND y.hour = h.hour
         AND y.date = strftime(CAST(d.date AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')
),
wanted AS (
    SELECT coalesce(sum(dau) FILTER (date = '2026-12-12'), 0) AS dau,
           coalesce(sum(dau) FILTER (date = '2026-12-11'), 0) AS dau_before,
           coalesce(sum(new_mid) FILTER (date = '2026-12-12'), 0) AS new_mid,
           coalesce(sum(new_mid) FILTER (date = '2026-12-11'), 0) AS new_mid_before,
           sum(order_amount) FILTER (date = '2026-12-12') AS amount,
           sum(order_amount) FILTER (date = '2026-12-11') AS amount_before
    FROM days
)
SELECT 'dau' AS id, 'all' AS hour, CAST(dau AS DOUBLE) AS today, CAST(dau_before AS DOUBLE) AS yesterday FROM wanted
UNION ALL SELECT 'new_mid', 'all', new_mid, new_mid_before FROM wanted
UNION ALL SELECT 'order_amount', 'all', amount, amount_before FROM wanted
UNION ALL SELECT metric, hour, today, yesterday FROM hours WHERE date = '2026-12-12'
