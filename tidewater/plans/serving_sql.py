"""Reference SQL (DuckDB dialect) stating what the serving queries return."""

CONSOLIDATE_EVENTS_SQL = """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM listen_events WHERE artist IS NOT NULL AND artist <> ''
"""

# Consolidated rows keep their arrival order (log file, line) for last-write-wins.
_ROWS = """
rows AS (SELECT * FROM listen_events WHERE artist IS NOT NULL AND artist <> '')"""

SESSION_ITEM_HISTORY_SQL = f"""
WITH {_ROWS}
SELECT sessionId, itemInSession, artist, song AS song_title, CAST(length AS FLOAT) AS song_length FROM (
  SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY log_file DESC, line_no DESC) rn
  FROM rows WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL)
WHERE rn = 1
"""

USER_SESSION_HISTORY_SQL = f"""
WITH {_ROWS}
SELECT userId, sessionId, itemInSession, artist, song AS song_title, firstName, lastName FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, sessionId, itemInSession
                               ORDER BY log_file DESC, line_no DESC) rn
  FROM rows WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND itemInSession IS NOT NULL)
WHERE rn = 1
"""

SONG_LISTENERS_SQL = f"""
WITH {_ROWS}
SELECT song AS song_title, userId, firstName, lastName FROM (
  SELECT *, row_number() OVER (PARTITION BY song, userId ORDER BY log_file DESC, line_no DESC) rn
  FROM rows WHERE song IS NOT NULL AND userId IS NOT NULL)
WHERE rn = 1
"""

LOOKUP_SESSION_ITEM_SQL = f"""
WITH {_ROWS},
k AS (SELECT arg_min(sessionId, (log_file, line_no)) AS s, arg_min(itemInSession, (log_file, line_no)) AS i
      FROM rows WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL),
t AS ({SESSION_ITEM_HISTORY_SQL})
SELECT artist, song_title, song_length FROM t, k WHERE t.sessionId = k.s AND t.itemInSession = k.i
"""

LOOKUP_USER_SESSION_SQL = f"""
WITH {_ROWS},
k AS (SELECT arg_min(userId, (log_file, line_no)) AS u, arg_min(sessionId, (log_file, line_no)) AS s
      FROM rows WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND itemInSession IS NOT NULL),
t AS ({USER_SESSION_HISTORY_SQL})
SELECT itemInSession, artist, song_title, firstName, lastName FROM t, k
WHERE t.userId = k.u AND t.sessionId = k.s ORDER BY itemInSession
"""

LOOKUP_SONG_LISTENERS_SQL = f"""
WITH {_ROWS},
k AS (SELECT arg_min(song, (log_file, line_no)) AS title FROM rows WHERE song IS NOT NULL AND userId IS NOT NULL),
t AS ({SONG_LISTENERS_SQL})
SELECT userId, firstName, lastName FROM t, k WHERE t.song_title = k.title ORDER BY userId
"""

SESSION_ITEM_UPSERT_SQL = SESSION_ITEM_HISTORY_SQL

DEPARTURE_SESSION_SONGS_SQL = f"""
SELECT * FROM ({USER_SESSION_HISTORY_SQL})
WHERE (userId, sessionId) IN (
  SELECT (userId, sessionId) FROM listen_events
  WHERE userId IS NOT NULL AND (auth = 'Cancelled' OR page = 'Submit Downgrade'))
"""
