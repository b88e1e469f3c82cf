"""Reference SQL (DuckDB dialect) stating what the reports on reactions, companions and retention return."""

from tidewater.plans.warehouse_sql import SONGPLAY_TUPLES_SQL

SONG_FEEDBACK_SQL = """
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) * FROM listen_events),
plays AS (SELECT * FROM lines WHERE page = 'NextSong'),
reactions AS (
  SELECT r.page, p.log_file, p.line_no,
         row_number() OVER (PARTITION BY r.log_file, r.line_no ORDER BY p.itemInSession DESC, p.log_file DESC, p.line_no DESC) AS place
  FROM lines r JOIN plays p ON p.sessionId = r.sessionId AND p.itemInSession < r.itemInSession
  WHERE r.page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist'))
SELECT song, artist, count(DISTINCT (p.log_file, p.line_no)) AS plays, count(*) FILTER (WHERE r.page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE r.page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (WHERE r.page = 'Add to Playlist') AS playlist_adds
FROM plays p LEFT JOIN reactions r ON r.place = 1 AND r.log_file = p.log_file AND r.line_no = p.line_no
GROUP BY song, artist
"""

SONG_COMPANIONS_SQL = f"""
WITH fact AS ({SONGPLAY_TUPLES_SQL}),
pairs AS (
  SELECT a.song_id, b.song_id AS companion_id, count(DISTINCT a.session_id) AS sessions_together
  FROM fact a JOIN fact b ON a.session_id = b.session_id AND a.song_id <> b.song_id GROUP BY ALL)
SELECT song_id, (row_number() OVER (PARTITION BY song_id ORDER BY sessions_together DESC, companion_id))::int AS companion_rank,
       companion_id, sessions_together
FROM pairs QUALIFY companion_rank <= 10
"""

LISTENER_RETENTION_SQL = """
WITH plays AS (
  SELECT userId, date_trunc('week', make_timestamp(ts * 1000))::date AS week FROM listen_events
  WHERE page = 'NextSong' AND userId IS NOT NULL),
cohorts AS (SELECT userId, min(week) AS cohort_week FROM plays GROUP BY userId),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::int AS weeks_later, cohort_size, count(DISTINCT userId) AS listeners
FROM plays JOIN cohorts USING (userId) JOIN sizes USING (cohort_week) GROUP BY ALL
"""
