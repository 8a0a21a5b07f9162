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
)
SELECT change_id, pos, topic, executed_at, image AS value FROM routed WHERE topic IS NOT NULL
