WITH change_rows AS (
    SELECT DISTINCT change_id, p AS pos, executed_at, op, rows[p + 1] AS image
    FROM (SELECT *, unnest(range(len(rows))) AS p FROM db_changes
          WHERE database_name = 'shop' AND entry_type = 'ROWDATA' AND table_name = 'order_info'
            AND op IN ('INSERT', 'UPDATE', 'DELETE'))
),
named AS (
    SELECT *, json_extract_string(j, '$.id') AS id,
           CASE WHEN op = 'DELETE' THEN 'deleted' ELSE coalesce(json_extract_string(j, '$.order_status'), '') END AS status
    FROM (SELECT *, CASE WHEN json_valid(image) THEN CASE WHEN json_type(image) = 'OBJECT' THEN image END END AS j
          FROM change_rows)
    WHERE j IS NOT NULL
),
compared AS (
    SELECT *, lag(status) OVER (PARTITION BY id ORDER BY executed_at, change_id, pos) AS old
    FROM named WHERE id <> ''
),
begun AS (
    SELECT *, lag(executed_at) OVER (PARTITION BY id ORDER BY executed_at, change_id, pos) AS since
    FROM (SELECT * FROM compared WHERE old IS NULL OR old <> status)
)
SELECT old AS from_status, status AS to_status, count(*) AS moves, count(DISTINCT id) AS orders,
       median(epoch_us(executed_at) // 1000 - epoch_us(since) // 1000) / 1000 AS median_seconds
FROM begun WHERE old IS NOT NULL
GROUP BY ALL
