"""Reference SQL (DuckDB dialect) stating what the warehouse and analytics queries return.

Each constant is an independent statement of one query's result over the input
tables registered as views under their own names; the tests compare the Spark
jobs with them.
"""

# Song plays with their zoneless start second, shared by the statements below.
_PLAYS = """
plays AS (
  SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time
  FROM listen_events WHERE page = 'NextSong'
)"""

SONGPLAY_TUPLES_SQL = f"""
WITH {_PLAYS}
SELECT DISTINCT p.start_time, p.userId AS user_id, p.level, c.song_id, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p JOIN song_catalog c ON c.title = p.song AND c.artist_name = p.artist
WHERE p.userId IS NOT NULL AND c.song_id IS NOT NULL AND c.artist_id IS NOT NULL
"""

SONGPLAYS_ALL_MATCHES_SQL = f"""
WITH {_PLAYS}
SELECT p.start_time, p.userId AS user_id, p.level, c.song_id, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p JOIN song_catalog c ON c.title = p.song AND c.artist_name = p.artist
"""

DIM_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE userId IS NOT NULL
"""

DIM_USERS_PLAYS_ONLY_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE userId IS NOT NULL AND page = 'NextSong'
"""

DIM_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL
"""

DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL
"""

_TIME = """
secs AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time
         FROM listen_events WHERE ts IS NOT NULL)"""

DIM_TIME_SQL = f"""
WITH {_TIME}
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM secs
"""

DIM_TIME_WEEKDAY_NAMES_SQL = f"""
WITH {_TIME}
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, rpad(dayname(start_time), 9, ' ') AS weekday
FROM secs
"""

LATEST_USER_LEVEL_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY userId ORDER BY ts DESC, log_file DESC, line_no DESC) AS rn
  FROM listen_events WHERE userId IS NOT NULL)
WHERE rn = 1
"""

UNMATCHED_PLAY_SONGS_SQL = """
SELECT song, artist, count(*) AS play_count
FROM listen_events p
WHERE page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist)
GROUP BY song, artist
"""

_FACT = f"fact AS ({SONGPLAY_TUPLES_SQL})"
_SONGS = f"songs AS ({DIM_SONGS_SQL})"
_ARTISTS = f"artists AS ({DIM_ARTISTS_SQL})"
_USERS = f"users AS ({DIM_USERS_SQL})"
_TIMEDIM = f"tdim AS ({DIM_TIME_SQL})"

TOP_SONGS_SQL = f"""
WITH {_FACT}, {_SONGS}
SELECT s.title, count(*) AS play_count FROM fact f JOIN songs s ON s.song_id = f.song_id
GROUP BY s.title ORDER BY play_count DESC, s.title LIMIT 5
"""

TOP_SONGS_BY_ARTIST_SQL = f"""
WITH {_FACT}, {_SONGS}, {_ARTISTS}
SELECT s.title, a.name, count(*) AS play_count
FROM fact f JOIN songs s ON s.song_id = f.song_id JOIN artists a ON a.artist_id = f.artist_id
GROUP BY s.title, a.name ORDER BY play_count DESC, s.title, a.name LIMIT 5
"""

PEAK_HOURS_SQL = f"""
WITH {_FACT}, {_TIMEDIM}
SELECT t.hour, count(*) AS play_count FROM fact f JOIN tdim t ON t.start_time = f.start_time
GROUP BY t.hour ORDER BY play_count DESC, t.hour LIMIT 5
"""

PLAYS_BY_HOUR_SQL = f"""
WITH {_FACT}, {_TIMEDIM}
SELECT t.hour, count(*) AS play_count FROM fact f JOIN tdim t ON t.start_time = f.start_time
GROUP BY t.hour ORDER BY t.hour
"""

PLAYS_BY_USER_LEVEL_SQL = f"""
WITH {_FACT}, {_USERS}
SELECT u.level, count(*) AS play_count FROM fact f JOIN users u ON u.user_id = f.user_id
GROUP BY u.level
"""

PLAYS_BY_USER_LEVEL_BETWEEN_SQL = f"""
WITH {_FACT}, {_USERS}
SELECT u.level, count(*) AS play_count FROM fact f JOIN users u ON u.user_id = f.user_id
WHERE f.start_time BETWEEN TIMESTAMP '2021-03-08 00:00:00' AND TIMESTAMP '2021-03-14 23:59:59'
GROUP BY u.level
"""

# Rounded with integer arithmetic: 201 / 200 must give 1.01 (half up).
LEVEL_ENGAGEMENT_SQL = f"""
WITH {_FACT}
SELECT level, count(DISTINCT user_id) AS user_count, count(*) AS total_plays,
       CAST((count(*) * 200 + count(DISTINCT user_id)) // (2 * count(DISTINCT user_id)) AS DOUBLE) / 100
         AS avg_plays_per_user
FROM fact GROUP BY level
"""

MOST_ACTIVE_USERS_SQL = f"""
WITH {_FACT}, {_USERS}
SELECT first_name, last_name, level, play_count FROM (
  SELECT u.user_id, u.first_name, u.last_name, u.level, count(*) AS play_count
  FROM fact f JOIN users u ON u.user_id = f.user_id
  GROUP BY u.user_id, u.first_name, u.last_name, u.level
  ORDER BY play_count DESC, u.user_id, u.level, u.first_name, u.last_name LIMIT 10)
"""

PLAYS_BY_WEEKDAY_SQL = f"""
WITH {_FACT}, {_TIMEDIM}
SELECT t.weekday, count(*) AS total_plays, count(DISTINCT f.user_id) AS unique_users
FROM fact f JOIN tdim t ON t.start_time = f.start_time GROUP BY t.weekday ORDER BY t.weekday
"""

JOIN_MATCH_PROFILE_SQL = f"""
WITH m AS ({SONGPLAYS_ALL_MATCHES_SQL})
SELECT count(*) AS matches, count(DISTINCT song_id) AS distinct_songs,
       count(DISTINCT artist_id) AS distinct_artists FROM m
"""

TIMESTAMP_PROFILE_SQL = """
SELECT count(DISTINCT ts // 1000) AS distinct_seconds, count(*) AS total_rows
FROM listen_events WHERE page = 'NextSong'
"""
