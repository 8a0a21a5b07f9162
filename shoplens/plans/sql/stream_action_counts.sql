WITH events AS (
    SELECT log_id, body, ts, json_extract_string(body, '$.evid') AS evid
    FROM (SELECT DISTINCT log_id, body, epoch_us(received_at) // 1000 AS ts FROM app_logs WHERE json_valid(body))
    WHERE json_type(body) = 'OBJECT' AND json_extract_string(body, '$.type') IS DISTINCT FROM 'startup'
      AND json_extract_string(body, '$.evid') IS NOT NULL
),
posts AS (
    SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS log_date, evid,
           ts - lag(ts) OVER (PARTITION BY body ORDER BY ts, log_id) AS since
    FROM events
)
SELECT log_date, evid, count(*) AS posts, count(*) FILTER (since IS NULL OR since > 60000) AS actions
FROM posts GROUP BY log_date, evid
