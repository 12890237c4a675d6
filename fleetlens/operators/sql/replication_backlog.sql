SELECT server_name, publication, subscriber_database, subscriber_server,
       CASE status WHEN 0 THEN 'Inactive' WHEN 1 THEN 'Subscribed' WHEN 2 THEN 'Active' ELSE 'Unknown' END AS status,
       (SELECT count(*) FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, pending_commands AS s FROM server_objects WHERE pending_commands IS NOT NULL)) p WHERE p.server_name = s.server_name AND p.publication = s.publication
        AND p.subscriber_database = s.subscriber_database) AS pending
FROM (SELECT server_name, collection_time, s.* FROM (SELECT server_name, collection_time, subscriptions AS s FROM server_objects WHERE subscriptions IS NOT NULL)) s
