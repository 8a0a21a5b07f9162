WITH entries AS (
    SELECT * FROM db_changes
    WHERE database_name = 'shop' AND entry_type = 'ROWDATA'
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY change_id) = 1
),
change_rows AS (
    SELECT change_id, CAST(p AS INTEGER) AS pos, executed_at, table_name, op, rows[p + 1] AS image
    FROM (SELECT *, unnest(range(len(rows))) AS p FROM entries)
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
)
SELECT change_id, pos, executed_at, op, id, login_name, nick_name, name, phone_num, email,
       user_level, CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(birthday, '%Y-%m-%d') AS DATE) END AS birthday, gender, create_time, operate_time
FROM user_ok
