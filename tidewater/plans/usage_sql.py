"""Reference SQL (DuckDB dialect) stating what the exact usage reports return."""

SESSION_SUMMARY_SQL = """
SELECT sessionId AS session_id, userId AS user_id,
       make_timestamp((min(ts) // 1000) * 1000000) AS first_play,
       make_timestamp((max(ts) // 1000) * 1000000) AS last_play,
       count(DISTINCT (log_file, line_no)) AS plays,
       count(DISTINCT (song, artist)) FILTER (WHERE song IS NOT NULL AND artist IS NOT NULL) AS distinct_songs
FROM listen_events
WHERE page = 'NextSong' AND userId IS NOT NULL AND sessionId IS NOT NULL
GROUP BY sessionId, userId
"""

DAILY_ACTIVE_LEVELS_SQL = """
SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS day, level, count(DISTINCT userId) AS listeners
FROM listen_events
WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""
