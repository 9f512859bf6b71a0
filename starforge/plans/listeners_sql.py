"""Reference SQL (DuckDB) for retention, level history, column summaries and the updated users."""

RETENTION_PER_WEEK_SQL = """
WITH a AS (SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS w FROM play_log
           WHERE page = 'NextSong' AND userId <> ''),
f AS (SELECT userId, min(w) AS c FROM a GROUP BY 1)
SELECT c AS cohort_week, CAST(date_diff('day', c, w) // 7 AS INTEGER) AS weeks_since,
       (SELECT count(*) FROM f g WHERE g.c = f.c) AS cohort_size, count(*) AS listeners
FROM a JOIN f USING (userId) GROUP BY 1, 2, 3
"""

LEVEL_STRETCHES_SQL = """
WITH m AS (SELECT userId, ts, arg_max(level, (sessionId, itemInSession, level)) AS level FROM play_log
           WHERE userId <> '' GROUP BY 1, 2),
c AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts) AS p FROM m)
SELECT userId AS user_id, level, epoch_ms(ts) AS start_date,
       epoch_ms(lead(ts) OVER (PARTITION BY userId ORDER BY ts)) AS end_date
FROM c WHERE p IS NULL OR p <> level
"""

COLUMN_FACTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS origin_table, '{b}' AS groupby_column, '{f}' AS fact_column, CAST({b} AS VARCHAR) AS group_value, "
    f"CAST(max({f}) AS DOUBLE) AS max_value, CAST(min({f}) AS DOUBLE) AS min_value, "
    f"avg(CAST({f} AS DOUBLE)) AS average_value FROM {t} GROUP BY {b}"
    for t, b, f in [("bike_trips", "usertype", "tripduration"), ("shop_transactions", "store_id", "amount_spent"),
                    ("arrival_records", "i94port", "i94bir"), ("airport_codes", "type", "elevation_ft")])

USERS_AFTER_UPDATE_SQL = """
WITH p AS (SELECT * FROM play_log WHERE page = 'NextSong' AND userId <> ''),
u AS (SELECT userId, arg_min({f: firstName, l: lastName, g: gender}, (log_file, ts, sessionId, itemInSession)) AS n,
             arg_max(level, (log_file, ts, sessionId, itemInSession)) AS level FROM p GROUP BY 1)
SELECT s.user_id, s.first_name, s.last_name, s.gender, coalesce(u.level, s.level) AS level
FROM star_users s LEFT JOIN u ON s.user_id = u.userId
UNION ALL
SELECT userId, n.f, n.l, n.g, level FROM u WHERE userId NOT IN (SELECT user_id FROM star_users WHERE user_id IS NOT NULL)
"""

ERASED_ROWS_PER_TABLE_SQL = """
WITH t AS (SELECT 'star_plays' AS table_name, user_id FROM star_plays
  UNION ALL SELECT 'star_users', user_id FROM star_users UNION ALL SELECT 'play_log', userId FROM play_log)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (user_id = '42') AS rows_erased,
       count(*) FILTER (user_id IS DISTINCT FROM '42') AS rows_after FROM t GROUP BY table_name
"""
