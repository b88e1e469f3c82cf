"""Reference SQL (DuckDB dialect) stating what the listener, song and motion reports return."""

from tidewater.plans.lake_sql import ACCELEROMETER_TRUSTED_SQL, CUSTOMERS_CURATED_SQL, STEP_TRAINER_TRUSTED_SQL
from tidewater.plans.warehouse_sql import LATEST_USER_LEVEL_SQL, SONGPLAY_TUPLES_SQL, UNMATCHED_PLAY_SONGS_SQL

_LINES = "lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM listen_events)"

SUBSCRIPTION_PERIODS_SQL = f"""
WITH {_LINES},
marked AS (
  SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY userId ORDER BY ts, log_file, line_no) AS starts
  FROM lines WHERE userId IS NOT NULL AND level IN ('free', 'paid')),
numbered AS (SELECT *, sum(starts::int) OVER (PARTITION BY userId ORDER BY ts, log_file, line_no) AS period_no FROM marked)
SELECT userId AS user_id, period_no::int AS period_no, level, make_timestamp(min(ts) // 1000 * 1000000) AS start_time,
       make_timestamp(max(ts) // 1000 * 1000000) AS end_time, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM numbered GROUP BY userId, period_no, level
"""

SUBSCRIPTION_COHORTS_SQL = f"""
WITH periods AS ({SUBSCRIPTION_PERIODS_SQL}),
pairs AS (
  SELECT a.user_id, a.level AS old, b.level AS new
  FROM periods a JOIN periods b ON a.user_id = b.user_id AND b.period_no = a.period_no + 1),
users AS (
  SELECT userId, min(registration) AS registered, count(*) FILTER (WHERE auth = 'Cancelled') > 0 AS cancelled
  FROM listen_events WHERE userId IS NOT NULL GROUP BY userId)
SELECT date_trunc('month', make_timestamp((floor(registered) * 1000)::bigint))::date AS registration_month, count(*) AS listeners,
       count(*) FILTER (WHERE userId IN (SELECT user_id FROM pairs WHERE old = 'free' AND new = 'paid')) AS upgraded,
       count(*) FILTER (WHERE userId IN (SELECT user_id FROM pairs WHERE old = 'paid' AND new = 'free')) AS downgraded,
       count(*) FILTER (WHERE cancelled) AS cancelled
FROM users GROUP BY 1
"""

LISTENER_PROFILES_SQL = f"""
WITH {_LINES}, latest AS ({LATEST_USER_LEVEL_SQL}),
artists AS (
  SELECT userId, artist, row_number() OVER (PARTITION BY userId ORDER BY count(*) DESC, artist) AS place
  FROM lines WHERE page = 'NextSong' AND artist <> '' GROUP BY userId, artist)
SELECT l.user_id, l.first_name, l.last_name, l.gender, l.level,
       make_timestamp(min(registration)::bigint // 1000 * 1000000) AS registered_at,
       make_timestamp(min(ts) // 1000 * 1000000) AS first_event, make_timestamp(max(ts) // 1000 * 1000000) AS last_event,
       count(DISTINCT sessionId) AS sessions, count(*) FILTER (WHERE page = 'NextSong') AS plays, any_value(a.artist) AS top_artist
FROM latest l JOIN lines e ON e.userId = l.user_id LEFT JOIN artists a ON a.userId = l.user_id AND a.place = 1
GROUP BY ALL
"""

PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH {_LINES},
seconds AS (
  SELECT unnest(range(ts // 1000, ts // 1000 + ceil(length)::bigint)) AS second
  FROM lines WHERE page = 'NextSong' AND length > 0 AND NOT isnan(length)),
playing AS (SELECT second, count(*) AS n FROM seconds GROUP BY second)
SELECT make_timestamp(second // 3600 * 3600000000) AS hour_start, max(n) AS peak_plays,
       make_timestamp(arg_min(second, (-n, second)) * 1000000) AS peak_time
FROM playing GROUP BY second // 3600
"""

WEEKLY_SONG_CHART_SQL = f"""
WITH fact AS ({SONGPLAY_TUPLES_SQL}),
counts AS (SELECT date_trunc('week', start_time)::date AS week_start, song_id, count(*) AS play_count FROM fact GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY week_start ORDER BY play_count DESC)::int AS play_rank FROM counts)
SELECT r.week_start, r.song_id, (SELECT min(title) FROM song_catalog c WHERE c.song_id = r.song_id) AS title,
       r.play_count, r.play_rank, p.play_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.song_id = r.song_id AND p.week_start = r.week_start - 7
"""

CATALOG_MATCH_CANDIDATES_SQL = f"""
WITH missing AS ({UNMATCHED_PLAY_SONGS_SQL})
SELECT DISTINCT m.song, m.artist, c.song_id, c.artist_id, m.play_count
FROM missing m JOIN song_catalog c
  ON lower(trim(m.song)) = lower(trim(c.title)) AND lower(trim(m.artist)) = lower(trim(c.artist_name))
"""

READING_GAPS_SQL = """
WITH times AS (SELECT DISTINCT "user", "timestamp" AS t FROM accelerometer_landing),
gaps AS (SELECT *, lag(t) OVER (PARTITION BY "user" ORDER BY t) AS before FROM times)
SELECT "user", t - before AS largest_gap_ms, before AS gap_start, CASE WHEN before IS NOT NULL THEN t END AS gap_end
FROM gaps QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY t - before DESC NULLS LAST, t) = 1
"""

READINGS_BEFORE_CONSENT_SQL = f"""
WITH readings AS ({ACCELEROMETER_TRUSTED_SQL}),
dates AS (SELECT email, min(sharewithresearchasofdate) AS consent_date FROM customer_landing GROUP BY email)
SELECT "user", consent_date, count(*) AS readings, count(*) FILTER (WHERE "timestamp" < consent_date) AS early_readings
FROM readings JOIN dates ON email = "user" GROUP BY ALL HAVING early_readings > 0
"""

MOTION_FEATURES_SQL = f"""
WITH steps AS ({STEP_TRAINER_TRUSTED_SQL}), readings AS ({ACCELEROMETER_TRUSTED_SQL}),
owners AS (SELECT DISTINCT email, serialnumber AS device FROM ({CUSTOMERS_CURATED_SQL})),
motion AS (SELECT device, "timestamp" AS t, sqrt(x * x + y * y + z * z) AS m FROM readings JOIN owners ON email = "user")
SELECT sensorreadingtime, serialnumber, distancefromobject, count(t) AS readings,
       avg(m) AS avg_magnitude, min(m) AS min_magnitude, max(m) AS max_magnitude
FROM steps LEFT JOIN motion ON device = serialnumber AND t > sensorreadingtime - 1000 AND t <= sensorreadingtime
GROUP BY ALL
"""
