WITH change_rows AS (
    SELECT change_id, p AS pos, executed_at, table_name, op, rows[p + 1] AS image
    FROM (SELECT *, unnest(range(len(rows))) AS p FROM db_changes
          WHERE database_name = 'shop' AND entry_type = 'ROWDATA' AND op IN ('INSERT', 'UPDATE', 'DELETE'))
),
named AS (
    SELECT *, CASE WHEN json_valid(image) AND json_type(image) = 'OBJECT'
                   THEN json_extract_string(image, '$.id') END AS id
    FROM change_rows
),
newest AS (
    SELECT * FROM named WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY executed_at DESC, change_id DESC, pos DESC) = 1
)
SELECT table_name, id, image, executed_at AS changed_at FROM newest WHERE op <> 'DELETE'
