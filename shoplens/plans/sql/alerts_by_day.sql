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
ev AS (
    SELECT log_id, mid, uid, evid, itemid, ts FROM logs
    WHERE type IS DISTINCT FROM 'startup' AND mid IS NOT NULL
),
win AS (
    SELECT ev.*, ts // 5000 - k AS ws FROM ev, range(60) AS r(k)
),
flagged AS (
    SELECT mid, ws,
           list_sort(list(DISTINCT uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL)) AS uids,
           coalesce(list_sort(list(DISTINCT itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL)), []::VARCHAR[]) AS itemIds,
           coalesce(list(evid ORDER BY ts, evid) FILTER (WHERE evid IS NOT NULL), []::VARCHAR[]) AS events
    FROM win GROUP BY mid, ws
    HAVING count(DISTINCT uid) FILTER (WHERE evid = 'coupon') >= 3
       AND NOT coalesce(bool_or(evid = 'clickItem'), false)
),
alerts AS (
    SELECT id, mid, uids, itemIds, events, ts FROM (
        SELECT mid || '_' || CAST((ws * 5000 + 299999) // 60000 AS VARCHAR) AS id, mid, uids, itemIds,
               events, ws * 5000 + 299999 AS ts
        FROM flagged)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC) = 1
)
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS day, count(*) AS alerts,
       count(DISTINCT mid) AS devices
FROM alerts GROUP BY 1
