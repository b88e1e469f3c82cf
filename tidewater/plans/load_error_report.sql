-- Rejected lines of the event-log load: lines that are not one JSON object, and
-- objects with a numeric field that is not a number, numeric string, empty string or null.
WITH parsed AS (
  SELECT path, line_no, body, json_valid(body) AS valid,
         CASE WHEN json_valid(body) THEN body ELSE '[]' END AS doc
  FROM landing_files
  WHERE path LIKE 'log_data/%' AND trim(body) <> ''),
lines AS (SELECT *, valid AND json_type(doc) = 'OBJECT' AS is_object FROM parsed),
objects AS (SELECT path, line_no, body, doc FROM lines WHERE is_object),
bad_values AS (
  SELECT path, line_no, body,
       CASE WHEN (json_type(doc, '$.itemInSession') IS NOT NULL AND json_type(doc, '$.itemInSession') <> 'NULL' AND NOT (json_type(doc, '$.itemInSession') = 'VARCHAR' AND json_extract_string(doc, '$.itemInSession') = '') AND (CASE WHEN (json_type(doc, '$.itemInSession') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(doc, '$.itemInSession') = 'VARCHAR' AND json_extract_string(doc, '$.itemInSession') <> '')) AND TRY_CAST(trim(json_extract_string(doc, '$.itemInSession')) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.itemInSession')) AS DECIMAL(38, 10))) THEN TRY_CAST(TRY_CAST(trim(json_extract_string(doc, '$.itemInSession')) AS DECIMAL(38, 10)) AS INTEGER) END) IS NULL) THEN 'itemInSession'
       WHEN (json_type(doc, '$.length') IS NOT NULL AND json_type(doc, '$.length') <> 'NULL' AND NOT (json_type(doc, '$.length') = 'VARCHAR' AND json_extract_string(doc, '$.length') = '') AND (CASE WHEN json_type(doc, '$.length') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(doc, '$.length') AS DOUBLE) WHEN json_type(doc, '$.length') = 'VARCHAR' AND json_extract_string(doc, '$.length') <> '' THEN TRY_CAST(trim(json_extract_string(doc, '$.length')) AS DOUBLE) END) IS NULL) THEN 'length'
       WHEN (json_type(doc, '$.registration') IS NOT NULL AND json_type(doc, '$.registration') <> 'NULL' AND NOT (json_type(doc, '$.registration') = 'VARCHAR' AND json_extract_string(doc, '$.registration') = '') AND (CASE WHEN json_type(doc, '$.registration') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(doc, '$.registration') AS DOUBLE) WHEN json_type(doc, '$.registration') = 'VARCHAR' AND json_extract_string(doc, '$.registration') <> '' THEN TRY_CAST(trim(json_extract_string(doc, '$.registration')) AS DOUBLE) END) IS NULL) THEN 'registration'
       WHEN (json_type(doc, '$.sessionId') IS NOT NULL AND json_type(doc, '$.sessionId') <> 'NULL' AND NOT (json_type(doc, '$.sessionId') = 'VARCHAR' AND json_extract_string(doc, '$.sessionId') = '') AND (CASE WHEN (json_type(doc, '$.sessionId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(doc, '$.sessionId') = 'VARCHAR' AND json_extract_string(doc, '$.sessionId') <> '')) AND TRY_CAST(trim(json_extract_string(doc, '$.sessionId')) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.sessionId')) AS DECIMAL(38, 10))) THEN TRY_CAST(TRY_CAST(trim(json_extract_string(doc, '$.sessionId')) AS DECIMAL(38, 10)) AS BIGINT) END) IS NULL) THEN 'sessionId'
       WHEN (json_type(doc, '$.status') IS NOT NULL AND json_type(doc, '$.status') <> 'NULL' AND NOT (json_type(doc, '$.status') = 'VARCHAR' AND json_extract_string(doc, '$.status') = '') AND (CASE WHEN (json_type(doc, '$.status') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(doc, '$.status') = 'VARCHAR' AND json_extract_string(doc, '$.status') <> '')) AND TRY_CAST(trim(json_extract_string(doc, '$.status')) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.status')) AS DECIMAL(38, 10))) THEN TRY_CAST(TRY_CAST(trim(json_extract_string(doc, '$.status')) AS DECIMAL(38, 10)) AS INTEGER) END) IS NULL) THEN 'status'
       WHEN (json_type(doc, '$.ts') IS NOT NULL AND json_type(doc, '$.ts') <> 'NULL' AND NOT (json_type(doc, '$.ts') = 'VARCHAR' AND json_extract_string(doc, '$.ts') = '') AND (CASE WHEN (json_type(doc, '$.ts') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(doc, '$.ts') = 'VARCHAR' AND json_extract_string(doc, '$.ts') <> '')) AND TRY_CAST(trim(json_extract_string(doc, '$.ts')) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.ts')) AS DECIMAL(38, 10))) THEN TRY_CAST(TRY_CAST(trim(json_extract_string(doc, '$.ts')) AS DECIMAL(38, 10)) AS BIGINT) END) IS NULL) THEN 'ts'
       WHEN (json_type(doc, '$.userId') IS NOT NULL AND json_type(doc, '$.userId') <> 'NULL' AND NOT (json_type(doc, '$.userId') = 'VARCHAR' AND json_extract_string(doc, '$.userId') = '') AND (CASE WHEN (json_type(doc, '$.userId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(doc, '$.userId') = 'VARCHAR' AND json_extract_string(doc, '$.userId') <> '')) AND TRY_CAST(trim(json_extract_string(doc, '$.userId')) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.userId')) AS DECIMAL(38, 10))) THEN TRY_CAST(TRY_CAST(trim(json_extract_string(doc, '$.userId')) AS DECIMAL(38, 10)) AS BIGINT) END) IS NULL) THEN 'userId' END AS column_name
  FROM objects)
SELECT path, line_no, column_name, 'bad_value' AS reason, body AS raw
FROM bad_values WHERE column_name IS NOT NULL
UNION ALL
SELECT path, line_no, NULL AS column_name, 'malformed' AS reason, body AS raw
FROM lines WHERE NOT is_object
