SELECT DISTINCT log_id, received_at, body FROM app_logs
WHERE NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
