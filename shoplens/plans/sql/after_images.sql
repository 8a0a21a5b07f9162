WITH entries AS (
    SELECT * FROM db_changes
    WHERE database_name = 'shop' AND entry_type = 'ROWDATA'
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY change_id) = 1
),
change_rows AS (
    SELECT change_id, CAST(p AS INTEGER) AS pos, executed_at, table_name, op, rows[p + 1] AS image
    FROM (SELECT *, unnest(range(len(rows))) AS p FROM entries)
)
SELECT change_id, pos, executed_at, table_name, op, image FROM change_rows
