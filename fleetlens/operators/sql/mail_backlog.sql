SELECT mail_id, server_name, status, requested_at,
       date_diff('minute', requested_at, ifnull(sent_at, TIMESTAMPTZ '2024-04-01 00:00:00+00')) AS queue_minutes, errors[-1] AS latest_error
FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, mail_items AS s FROM server_records WHERE mail_items IS NOT NULL))
WHERE status IN ('failed', 'retrying', 'unsent') OR requested_at >= TIMESTAMPTZ '2024-03-31 00:00:00+00'
