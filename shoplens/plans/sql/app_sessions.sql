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
marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER device <= 1800000 THEN 0 ELSE 1 END AS begins
    FROM logs WHERE mid IS NOT NULL WINDOW device AS (PARTITION BY mid ORDER BY ts, log_id)
),
visits AS (
    SELECT *, sum(begins) OVER (PARTITION BY mid ORDER BY ts, log_id) AS visit FROM marked
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) FILTER (type = 'startup') AS launches,
       count(*) FILTER (type IS DISTINCT FROM 'startup') AS events,
       count(DISTINCT nullif(uid, '')) AS accounts,
       count(DISTINCT pgid) FILTER (type IS DISTINCT FROM 'startup') AS pages
FROM visits GROUP BY mid, visit
