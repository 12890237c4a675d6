WITH props AS (SELECT DISTINCT ON (server_name, collection_time, database_id) * FROM db_props),
cur AS (
  SELECT * FROM props p
  WHERE CAST(collection_time AS DATE) = (SELECT max(CAST(q.collection_time AS DATE)) FROM props q
                                         WHERE q.server_name = p.server_name)
),
base AS (
  SELECT * FROM props p
  WHERE CAST(collection_time AS DATE) = (SELECT min(CAST(q.collection_time AS DATE)) FROM props q
                                         WHERE q.server_name = p.server_name
                                           AND CAST(q.collection_time AS DATE) >= DATE '2024-03-01')
),
pairs AS (
  SELECT c.server_name, c.database_name, b.database_name AS base_name,
         [CAST(b.recovery_model AS VARCHAR), CAST(b.compatibility_level AS VARCHAR), CAST(b.auto_shrink AS VARCHAR),
          CAST(b.auto_close AS VARCHAR), CAST(b.page_verify AS VARCHAR), CAST(b.is_encrypted AS VARCHAR)] AS old_v,
         [CAST(c.recovery_model AS VARCHAR), CAST(c.compatibility_level AS VARCHAR), CAST(c.auto_shrink AS VARCHAR),
          CAST(c.auto_close AS VARCHAR), CAST(c.page_verify AS VARCHAR), CAST(c.is_encrypted AS VARCHAR)] AS new_v
  FROM cur c LEFT JOIN base b ON b.server_name = c.server_name AND b.database_name = c.database_name
),
props_list AS (
  SELECT * FROM (VALUES (1, 'recovery_model'), (2, 'compatibility_level'), (3, 'auto_shrink'), (4, 'auto_close'),
                        (5, 'page_verify'), (6, 'is_encrypted')) t(i, property)
)
SELECT server_name, database_name, 'NEW_DB' AS change, CAST(NULL AS VARCHAR) AS property,
       CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value
FROM pairs WHERE base_name IS NULL
UNION ALL
SELECT p.server_name, p.database_name, 'CHANGED', l.property, list_extract(p.old_v, l.i), list_extract(p.new_v, l.i)
FROM pairs p CROSS JOIN props_list l
WHERE p.base_name IS NOT NULL AND list_extract(p.old_v, l.i) IS DISTINCT FROM list_extract(p.new_v, l.i)
