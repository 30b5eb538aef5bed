WITH types AS (
  SELECT table_name, lower(column_name) AS column_name,
         CASE data_type
           WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
           WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns
  WHERE table_name IN ('users', 'sessions', 'flights', 'hotels')
),
present AS (
  SELECT 'users' AS table_name, column_name, non_null, (SELECT COUNT(*) FROM users) AS rows
  FROM (UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM users) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
  UNION ALL
  SELECT 'sessions', column_name, non_null, (SELECT COUNT(*) FROM sessions)
  FROM (UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM sessions) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
  UNION ALL
  SELECT 'flights', column_name, non_null, (SELECT COUNT(*) FROM flights)
  FROM (UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM flights) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
  UNION ALL
  SELECT 'hotels', column_name, non_null, (SELECT COUNT(*) FROM hotels)
  FROM (UNPIVOT (SELECT COUNT(COLUMNS(*)) FROM hotels) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
)
SELECT t.table_name, t.column_name, t.data_type, CAST(p.non_null AS BIGINT) AS non_null, CAST(p.rows AS BIGINT) AS rows
FROM types t JOIN present p ON p.table_name = t.table_name AND lower(p.column_name) = t.column_name
