-- Typed staging rows of the event logs: one row per JSON-object line whose numeric
-- fields are numbers, numeric strings, empty strings or null (whole numbers for integers).
WITH lines AS (
  SELECT json_valid(body) AS valid,
         CASE WHEN json_valid(body) THEN body ELSE '[]' END AS doc
  FROM landing_files
  WHERE path LIKE 'log_data/%' AND trim(body) <> ''),
objects AS (SELECT doc FROM lines WHERE valid AND json_type(doc) = 'OBJECT')
SELECT
       json_extract_string(doc, '$.artist') AS artist,
       json_extract_string(doc, '$.auth') AS auth,
       json_extract_string(doc, '$.firstName') AS firstName,
       json_extract_string(doc, '$.gender') AS gender,
       CASE WHEN (json_type(doc, '$.itemInSession') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(doc, '$.itemInSession') = 'VARCHAR' AND json_extract_string(doc, '$.itemInSession') <> ''))
                 AND TRY_CAST(trim(json_extract_string(doc, '$.itemInSession')) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.itemInSession')) AS DECIMAL(38, 10)))
            THEN TRY_CAST(TRY_CAST(trim(json_extract_string(doc, '$.itemInSession')) AS DECIMAL(38, 10)) AS INTEGER) END AS itemInSession,
       json_extract_string(doc, '$.lastName') AS lastName,
       CASE WHEN json_type(doc, '$.length') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(doc, '$.length') AS DOUBLE)
            WHEN json_type(doc, '$.length') = 'VARCHAR' AND json_extract_string(doc, '$.length') <> '' THEN TRY_CAST(trim(json_extract_string(doc, '$.length')) AS DOUBLE) END AS length,
       json_extract_string(doc, '$.level') AS level,
       json_extract_string(doc, '$.location') AS location,
       json_extract_string(doc, '$.method') AS method,
       json_extract_string(doc, '$.page') AS page,
       CASE WHEN json_type(doc, '$.registration') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(doc, '$.registration') AS DOUBLE)
            WHEN json_type(doc, '$.registration') = 'VARCHAR' AND json_extract_string(doc, '$.registration') <> '' THEN TRY_CAST(trim(json_extract_string(doc, '$.registration')) AS DOUBLE) END AS registration,
       CASE WHEN (json_type(doc, '$.sessionId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(doc, '$.sessionId') = 'VARCHAR' AND json_extract_string(doc, '$.sessionId') <> ''))
                 AND TRY_CAST(trim(json_extract_string(doc, '$.sessionId')) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.sessionId')) AS DECIMAL(38, 10)))
            THEN TRY_CAST(TRY_CAST(trim(json_extract_string(doc, '$.sessionId')) AS DECIMAL(38, 10)) AS BIGINT) END AS sessionId,
       json_extract_string(doc, '$.song') AS song,
       CASE WHEN (json_type(doc, '$.status') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(doc, '$.status') = 'VARCHAR' AND json_extract_string(doc, '$.status') <> ''))
                 AND TRY_CAST(trim(json_extract_string(doc, '$.status')) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.status')) AS DECIMAL(38, 10)))
            THEN TRY_CAST(TRY_CAST(trim(json_extract_string(doc, '$.status')) AS DECIMAL(38, 10)) AS INTEGER) END AS status,
       CASE WHEN (json_type(doc, '$.ts') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(doc, '$.ts') = 'VARCHAR' AND json_extract_string(doc, '$.ts') <> ''))
                 AND TRY_CAST(trim(json_extract_string(doc, '$.ts')) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.ts')) AS DECIMAL(38, 10)))
            THEN TRY_CAST(TRY_CAST(trim(json_extract_string(doc, '$.ts')) AS DECIMAL(38, 10)) AS BIGINT) END AS ts,
       json_extract_string(doc, '$.userAgent') AS userAgent,
       CASE WHEN (json_type(doc, '$.userId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(doc, '$.userId') = 'VARCHAR' AND json_extract_string(doc, '$.userId') <> ''))
                 AND TRY_CAST(trim(json_extract_string(doc, '$.userId')) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.userId')) AS DECIMAL(38, 10)))
            THEN TRY_CAST(TRY_CAST(trim(json_extract_string(doc, '$.userId')) AS DECIMAL(38, 10)) AS BIGINT) END AS userId
FROM objects
WHERE NOT (
    (json_type(doc, '$.itemInSession') IS NOT NULL AND json_type(doc, '$.itemInSession') <> 'NULL' AND NOT (json_type(doc, '$.itemInSession') = 'VARCHAR' AND json_extract_string(doc, '$.itemInSession') = '')
          AND (CASE WHEN (json_type(doc, '$.itemInSession') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(doc, '$.itemInSession') = 'VARCHAR' AND json_extract_string(doc, '$.itemInSession') <> ''))
                 AND TRY_CAST(trim(json_extract_string(doc, '$.itemInSession')) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.itemInSession')) AS DECIMAL(38, 10)))
            THEN TRY_CAST(TRY_CAST(trim(json_extract_string(doc, '$.itemInSession')) AS DECIMAL(38, 10)) AS INTEGER) END) IS NULL)
    OR (json_type(doc, '$.length') IS NOT NULL AND json_type(doc, '$.length') <> 'NULL' AND NOT (json_type(doc, '$.length') = 'VARCHAR' AND json_extract_string(doc, '$.length') = '')
          AND (CASE WHEN json_type(doc, '$.length') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(doc, '$.length') AS DOUBLE)
            WHEN json_type(doc, '$.length') = 'VARCHAR' AND json_extract_string(doc, '$.length') <> '' THEN TRY_CAST(trim(json_extract_string(doc, '$.length')) AS DOUBLE) END) IS NULL)
    OR (json_type(doc, '$.registration') IS NOT NULL AND json_type(doc, '$.registration') <> 'NULL' AND NOT (json_type(doc, '$.registration') = 'VARCHAR' AND json_extract_string(doc, '$.registration') = '')
          AND (CASE WHEN json_type(doc, '$.registration') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract_string(doc, '$.registration') AS DOUBLE)
            WHEN json_type(doc, '$.registration') = 'VARCHAR' AND json_extract_string(doc, '$.registration') <> '' THEN TRY_CAST(trim(json_extract_string(doc, '$.registration')) AS DOUBLE) END) IS NULL)
    OR (json_type(doc, '$.sessionId') IS NOT NULL AND json_type(doc, '$.sessionId') <> 'NULL' AND NOT (json_type(doc, '$.sessionId') = 'VARCHAR' AND json_extract_string(doc, '$.sessionId') = '')
          AND (CASE WHEN (json_type(doc, '$.sessionId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(doc, '$.sessionId') = 'VARCHAR' AND json_extract_string(doc, '$.sessionId') <> ''))
                 AND TRY_CAST(trim(json_extract_string(doc, '$.sessionId')) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.sessionId')) AS DECIMAL(38, 10)))
            THEN TRY_CAST(TRY_CAST(trim(json_extract_string(doc, '$.sessionId')) AS DECIMAL(38, 10)) AS BIGINT) END) IS NULL)
    OR (json_type(doc, '$.status') IS NOT NULL AND json_type(doc, '$.status') <> 'NULL' AND NOT (json_type(doc, '$.status') = 'VARCHAR' AND json_extract_string(doc, '$.status') = '')
          AND (CASE WHEN (json_type(doc, '$.status') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(doc, '$.status') = 'VARCHAR' AND json_extract_string(doc, '$.status') <> ''))
                 AND TRY_CAST(trim(json_extract_string(doc, '$.status')) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.status')) AS DECIMAL(38, 10)))
            THEN TRY_CAST(TRY_CAST(trim(json_extract_string(doc, '$.status')) AS DECIMAL(38, 10)) AS INTEGER) END) IS NULL)
    OR (json_type(doc, '$.ts') IS NOT NULL AND json_type(doc, '$.ts') <> 'NULL' AND NOT (json_type(doc, '$.ts') = 'VARCHAR' AND json_extract_string(doc, '$.ts') = '')
          AND (CASE WHEN (json_type(doc, '$.ts') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(doc, '$.ts') = 'VARCHAR' AND json_extract_string(doc, '$.ts') <> ''))
                 AND TRY_CAST(trim(json_extract_string(doc, '$.ts')) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.ts')) AS DECIMAL(38, 10)))
            THEN TRY_CAST(TRY_CAST(trim(json_extract_string(doc, '$.ts')) AS DECIMAL(38, 10)) AS BIGINT) END) IS NULL)
    OR (json_type(doc, '$.userId') IS NOT NULL AND json_type(doc, '$.userId') <> 'NULL' AND NOT (json_type(doc, '$.userId') = 'VARCHAR' AND json_extract_string(doc, '$.userId') = '')
          AND (CASE WHEN (json_type(doc, '$.userId') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(doc, '$.userId') = 'VARCHAR' AND json_extract_string(doc, '$.userId') <> ''))
                 AND TRY_CAST(trim(json_extract_string(doc, '$.userId')) AS DECIMAL(38, 10)) = floor(TRY_CAST(trim(json_extract_string(doc, '$.userId')) AS DECIMAL(38, 10)))
            THEN TRY_CAST(TRY_CAST(trim(json_extract_string(doc, '$.userId')) AS DECIMAL(38, 10)) AS BIGINT) END) IS NULL))
