SELECT * EXCLUDE (dv_load_timestamp, event_id) FROM web_sessions ORDER BY session_id LIMIT 5
