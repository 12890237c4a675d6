WITH r AS (SELECT DISTINCT ON (server_name, collection_time, session_id) * FROM requests)
SELECT server_name, collection_time, session_id, command, database_name, percent_complete,
       CAST(elapsed_ms // 1000 AS BIGINT) AS elapsed_s,
       CASE WHEN percent_complete > 0 THEN
         make_timestamp(epoch_us(start_time) + CAST(trunc(elapsed_ms * 100.0 / percent_complete * 1000.0) AS BIGINT))
       END AS expected_finish
FROM r
WHERE upper(command) LIKE 'BACKUP%' OR upper(command) LIKE 'RESTORE%' OR upper(command) LIKE 'DBCCFILESCOMPACT%'
