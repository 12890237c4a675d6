WITH props AS (SELECT DISTINCT ON (server_name, collection_time, database_id) * FROM db_props),
dbs AS (
  SELECT * FROM props p
  WHERE CAST(collection_time AS DATE) = (SELECT max(CAST(q.collection_time AS DATE)) FROM props q
                                         WHERE q.server_name = p.server_name)
)
SELECT server_name, database_name, encryption_state,
       CASE WHEN encryption_state = 3 THEN 'ENCRYPTED' WHEN encryption_state IN (2, 4) THEN 'CHANGING'
            WHEN encryption_state = 5 THEN 'DECRYPTING' ELSE 'UNENCRYPTED' END AS status
FROM dbs
