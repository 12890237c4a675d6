WITH props AS (SELECT DISTINCT ON (server_name, collection_time, database_id) * FROM db_props),
dbs AS (
  SELECT * FROM props p
  WHERE CAST(collection_time AS DATE) = (SELECT max(CAST(q.collection_time AS DATE)) FROM props q
                                         WHERE q.server_name = p.server_name)
),
j AS (
  SELECT d.server_name, d.database_name, d.compatibility_level,
         CAST(split_part(i.version, '.', 1) AS INTEGER) * 10 AS native_level
  FROM dbs d JOIN instances i ON i.server_name = d.server_name
)
SELECT server_name, database_name, compatibility_level, CAST(native_level AS INTEGER) AS native_level,
       CAST(native_level - compatibility_level AS INTEGER) AS gap,
       CASE WHEN native_level - compatibility_level > 20 THEN 'NEEDS UPGRADE'
            WHEN native_level - compatibility_level > 0 THEN 'BELOW NATIVE'
            WHEN native_level - compatibility_level = 0 THEN 'AT NATIVE'
            ELSE 'ABOVE NATIVE' END AS status
FROM j
