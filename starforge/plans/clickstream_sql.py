"""Reference SQL (DuckDB dialect) for the clickstream queries, over the raw
tables registered as views under their own names.  Tests compare each query
with its statement."""

PLAYS_PER_HOUR_SQL = """
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, count(*) AS plays
FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

ONE_USERS_EVENTS_SQL = """
SELECT userId, firstName, page, song FROM play_log WHERE userId = '42'
"""

DOWNGRADE_PHASE_PER_EVENT_SQL = """
WITH v AS (
  SELECT * FROM play_log WHERE userId IS NOT NULL AND userId <> '' AND sessionId IS NOT NULL
), d AS (SELECT userId, ts FROM v WHERE page = 'Submit Downgrade')
SELECT v.userId, v.firstName, v.ts, v.page, v.level,
       (SELECT count(*) FROM d WHERE d.userId = v.userId AND d.ts >= v.ts) AS phase
FROM v
"""

PAGES_NEVER_OPENED_BY_ANONYMOUS_SQL = """
SELECT DISTINCT page FROM play_log WHERE page IS NOT NULL
EXCEPT SELECT page FROM play_log WHERE userId = ''
"""

LOGGED_OUT_EVENTS_WITH_USER_SQL = """
SELECT count(*) AS n FROM play_log
WHERE auth IN ('Guest', 'Logged Out') AND userId IS NOT NULL AND userId <> ''
"""

FEMALE_USER_COUNT_SQL = """
SELECT count(DISTINCT userId) AS users FROM play_log WHERE gender = 'F'
"""

TOP_ARTIST_SQL = """
SELECT artist, count(*) AS plays FROM play_log WHERE artist IS NOT NULL
GROUP BY artist ORDER BY plays DESC, artist ASC LIMIT 1
"""

TOP_ARTISTS_WITH_TIES_SQL = """
WITH c AS (SELECT artist, count(*) AS plays FROM play_log WHERE artist IS NOT NULL GROUP BY artist)
SELECT artist, plays FROM c WHERE plays = (SELECT max(plays) FROM c)
"""

MEAN_SONGS_BETWEEN_HOME_VISITS_SQL = """
WITH r AS (SELECT userId, ts, page FROM play_log WHERE page IN ('NextSong', 'Home')),
h AS (SELECT userId, ts FROM r WHERE page = 'Home'),
p AS (SELECT r.userId, r.page,
             (SELECT count(*) FROM h WHERE h.userId = r.userId AND h.ts >= r.ts) AS period FROM r)
SELECT avg(n)::DOUBLE AS avg_songs FROM (
  SELECT userId, period, count(*) AS n FROM p WHERE page = 'NextSong' GROUP BY 1, 2)
"""

MEAN_SONGS_BETWEEN_HOME_VISITS_ROW_FRAME_SQL = """
WITH r AS (SELECT userId, ts, itemInSession, sessionId, page FROM play_log
           WHERE page IN ('NextSong', 'Home')),
p AS (SELECT userId, page,
             sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
               PARTITION BY userId ORDER BY ts DESC, itemInSession DESC, sessionId DESC, page ASC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period FROM r)
SELECT avg(n)::DOUBLE AS avg_songs FROM (
  SELECT userId, period, count(*) AS n FROM p WHERE page = 'NextSong' GROUP BY 1, 2)
"""

MEAN_SONGS_BETWEEN_LAST_TWO_HOME_VISITS_SQL = """
WITH h AS (SELECT userId, ts FROM play_log WHERE page = 'Home'),
p AS (SELECT l.userId, l.page,
             (SELECT count(*) FROM h WHERE h.userId = l.userId AND h.ts >= l.ts) AS phase
      FROM play_log l),
q AS (SELECT DISTINCT userId FROM p WHERE phase = 2)
SELECT avg(n)::DOUBLE AS avg_songs FROM (
  SELECT userId, count(*) AS n FROM p WHERE page = 'NextSong' AND phase = 1
    AND userId IN (SELECT userId FROM q) GROUP BY userId)
"""

ACTIVE_AND_PAID_USERS_PER_DAY_SQL = """
SELECT CAST(epoch_ms(ts) AS DATE) AS day, count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_users
FROM play_log WHERE userId IS NOT NULL AND userId <> '' AND ts IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

EVENTS_PER_USER_SESSION_SQL = """
SELECT userId AS user_id, sessionId AS session_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM play_log GROUP BY 1, 2
"""

SONGS_OF_THE_WEEK_SQL = """
WITH c AS (SELECT date_trunc('week', epoch_ms(ts))::DATE AS week, artist, song, count(*) AS plays
  FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY plays DESC, artist, song)::INTEGER AS rank FROM c),
chart AS (SELECT * FROM r WHERE rank <= 50)
SELECT a.week, a.rank, a.artist, a.song, a.plays, b.rank AS last_rank,
       (row_number() OVER (PARTITION BY a.artist, a.song ORDER BY a.week))::INTEGER AS weeks_on_chart
FROM chart a LEFT JOIN chart b ON a.artist = b.artist AND a.song = b.song AND b.week = a.week - 7
"""

PRODUCTS_IN_USER_AGENTS_SQL = r"""
WITH a AS (SELECT userId, regexp_split_to_array(regexp_replace(userAgent, '"|\([^)]*\)', '', 'g'), '\s+') AS parts
  FROM play_log WHERE userAgent IS NOT NULL),
named AS (SELECT userId, list_filter(parts, lambda x: regexp_matches(x, '^[^/]+/.')) AS parts FROM a),
p AS (SELECT userId, parts, unnest(parts) AS part, generate_subscripts(parts, 1) AS i FROM named)
SELECT split_part(part, '/', 1) AS product, substr(part, strpos(part, '/') + 1) AS version, count(*) AS events,
       count(DISTINCT userId) FILTER (userId <> '') AS listeners
FROM p WHERE list_position(list_transform(parts, lambda x: split_part(x, '/', 1)), split_part(part, '/', 1)) = i
GROUP BY 1, 2
"""
