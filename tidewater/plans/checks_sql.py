"""Reference SQL (DuckDB dialect) stating what the data checks return."""

TABLE_ROW_COUNTS_SQL = """
SELECT 'listen_events' AS table_name, count(*) AS row_count FROM listen_events
UNION ALL SELECT 'song_catalog', count(*) FROM song_catalog
UNION ALL SELECT 'customer_landing', count(*) FROM customer_landing
UNION ALL SELECT 'accelerometer_landing', count(*) FROM accelerometer_landing
UNION ALL SELECT 'step_trainer_landing', count(*) FROM step_trainer_landing
UNION ALL SELECT 'landing_files', count(*) FROM landing_files
"""

# Without explicit expectations every table is expected to hold no repeated rows.
RECONCILE_COUNTS_SQL = """
WITH c AS (
  SELECT 'listen_events' AS table_name, (SELECT count(*) FROM listen_events) AS actual,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM listen_events)) AS expected
  UNION ALL SELECT 'song_catalog', (SELECT count(*) FROM song_catalog),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM song_catalog))
  UNION ALL SELECT 'customer_landing', (SELECT count(*) FROM customer_landing),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_landing))
  UNION ALL SELECT 'accelerometer_landing', (SELECT count(*) FROM accelerometer_landing),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM accelerometer_landing))
  UNION ALL SELECT 'step_trainer_landing', (SELECT count(*) FROM step_trainer_landing),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM step_trainer_landing))
  UNION ALL SELECT 'landing_files', (SELECT count(*) FROM landing_files),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM landing_files)))
SELECT table_name, actual, expected, actual - expected AS difference,
       CASE WHEN actual = expected THEN 'match' ELSE 'mismatch' END AS verdict
FROM c
"""

NULL_KEY_COUNTS_SQL = """
SELECT 'listen_events' AS table_name, 'userId' AS key_column,
       count(*) FILTER (WHERE userId IS NULL) AS null_count, count(*) AS row_count FROM listen_events
UNION ALL SELECT 'song_catalog', 'song_id', count(*) FILTER (WHERE song_id IS NULL), count(*) FROM song_catalog
UNION ALL SELECT 'customer_landing', 'email', count(*) FILTER (WHERE email IS NULL), count(*) FROM customer_landing
UNION ALL SELECT 'accelerometer_landing', 'user', count(*) FILTER (WHERE "user" IS NULL), count(*)
  FROM accelerometer_landing
UNION ALL SELECT 'step_trainer_landing', 'serialnumber', count(*) FILTER (WHERE serialnumber IS NULL), count(*)
  FROM step_trainer_landing
"""

KEY_PROFILE_SQL = """
SELECT min(song_id) AS min_key, max(song_id) AS max_key, count(DISTINCT song_id) AS distinct_keys,
       count(*) AS total_rows FROM song_catalog
"""

DUPLICATE_SONG_IDS_SQL = """
SELECT song_id, count(*) AS occurrence_count FROM song_catalog WHERE song_id IS NOT NULL
GROUP BY song_id HAVING count(*) > 1 ORDER BY occurrence_count DESC, song_id LIMIT 5
"""

DUPLICATE_ARTIST_RECORDS_SQL = """
WITH artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude
  FROM song_catalog WHERE artist_id IS NOT NULL)
SELECT artist_id, name, count(*) AS occurrence_count FROM artists
GROUP BY artist_id, name HAVING count(*) > 1 ORDER BY occurrence_count DESC, artist_id, name LIMIT 5
"""

DUPLICATE_STEP_READINGS_SQL = """
SELECT sensorreadingtime, serialnumber, count(*) AS occurrence_count FROM step_trainer_landing
GROUP BY sensorreadingtime, serialnumber HAVING count(*) > 1
"""
