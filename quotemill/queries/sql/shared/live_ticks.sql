SELECT * FROM ({{messages}}) WHERE event_time IS NOT NULL
