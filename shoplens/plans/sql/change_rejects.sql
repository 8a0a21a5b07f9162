WITH entries AS (
    SELECT * FROM db_changes
    WHERE database_name = 'shop' AND entry_type = 'ROWDATA'
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY change_id) = 1
),
change_rows AS (
    SELECT change_id, CAST(p AS INTEGER) AS pos, executed_at, table_name, op, rows[p + 1] AS image
    FROM (SELECT *, unnest(range(len(rows))) AS p FROM entries)
),
routed AS (
    SELECT *, CASE WHEN table_name = 'order_info' AND op = 'INSERT' THEN 'order'
                   WHEN table_name = 'order_detail' AND op = 'INSERT' THEN 'order_detail'
                   WHEN table_name = 'user_info' AND op IN ('INSERT', 'UPDATE') THEN 'user' END AS topic
    FROM change_rows
),
rejects AS (
    SELECT change_id, pos, table_name, image,
           CASE WHEN j IS NULL THEN 'bad_json'
                WHEN coalesce(json_extract_string(j, '$.id'), '') = ''
                     OR (table_name = 'order_detail' AND coalesce(json_extract_string(j, '$.order_id'), '') = '')
                     THEN 'missing_id'
                WHEN table_name = 'order_info'
                     AND NOT coalesce((regexp_full_match(json_extract_string(j, '$.create_time'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(json_extract_string(j, '$.create_time'), '%Y-%m-%d %H:%M:%S') IS NOT NULL), false)
                     THEN 'bad_time' END AS reason
    FROM (SELECT *, CASE WHEN json_valid(image) THEN CASE WHEN json_type(image) = 'OBJECT' THEN image END END AS j
          FROM routed WHERE topic IS NOT NULL)
)
SELECT change_id, pos, table_name, reason, image FROM rejects WHERE reason IS NOT NULL
