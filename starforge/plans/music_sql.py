"""Reference SQL (DuckDB dialect) for the music-star queries, over the raw
``play_log`` and ``song_catalog`` tables."""

DISTINCT_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
"""

DISTINCT_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog
"""

USERS_AT_LATEST_PLAY_SQL = """
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, sessionId DESC NULLS LAST,
                                                         itemInSession DESC NULLS LAST, firstName DESC NULLS LAST,
                                                         lastName DESC NULLS LAST, gender DESC NULLS LAST,
                                                         level DESC NULLS LAST) = 1
"""

PLAY_START_TIMES_SQL = """
SELECT DISTINCT epoch_ms(ts) AS start_time,
       CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, CAST(day(epoch_ms(ts)) AS INTEGER) AS day,
       CAST(week(epoch_ms(ts)) AS INTEGER) AS week, CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
       CAST(year(epoch_ms(ts)) AS INTEGER) AS year, CAST(dayofweek(epoch_ms(ts)) + 1 AS INTEGER) AS weekday
FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL
"""

_EXACT_MATCH = """
WITH s AS (SELECT DISTINCT song_id, artist_id, title, artist_name, duration FROM song_catalog),
f AS (
  SELECT epoch_ms(l.ts) AS start_time, l.userId AS user_id, l.level, s.song_id, s.artist_id,
         l.sessionId AS session_id, l.location, l.userAgent AS user_agent
  FROM play_log l LEFT JOIN s ON l.song = s.title AND l.artist = s.artist_name AND l.length = s.duration
  WHERE l.page = 'NextSong'
)
"""

PLAYS_WITHOUT_KEY_SQL = _EXACT_MATCH + """
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM f
"""

_ROUNDED_MATCH = """
WITH s AS (SELECT DISTINCT title, artist_name, round(duration) AS secs, song_id, artist_id FROM song_catalog)
"""

HASHED_PLAYS_SQL = _ROUNDED_MATCH + """
SELECT CASE WHEN l.sessionId IS NULL OR l.ts IS NULL THEN NULL ELSE
         md5(CAST(l.sessionId AS VARCHAR) || strftime(epoch_ms((l.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) END AS songplay_id,
       epoch_ms((l.ts // 1000) * 1000) AS start_time, l.userId AS user_id, l.level, s.song_id, s.artist_id,
       l.sessionId AS session_id, l.location, l.userAgent AS user_agent
FROM play_log l LEFT JOIN s ON l.song = s.title AND l.artist = s.artist_name AND round(l.length) = s.secs
WHERE l.page = 'NextSong'
"""

SCHEDULED_DAY_PLAYS_SQL = _ROUNDED_MATCH + """
SELECT md5(CAST(l.sessionId AS VARCHAR) || strftime(epoch_ms((l.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((l.ts // 1000) * 1000) AS start_time, l.userId AS user_id, l.level, s.song_id, s.artist_id,
       l.sessionId AS session_id, l.location, l.userAgent AS user_agent
FROM play_log l LEFT JOIN s ON l.song = s.title AND l.artist = s.artist_name AND round(l.length) = s.secs
WHERE l.page = 'NextSong' AND l.log_file = 'log_data/2018/11/2018-11-15-events.json'
"""

PLAY_SEQUENCE_SQL = """
SELECT row_number() OVER (ORDER BY ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST,
         userId NULLS FIRST, song NULLS FIRST, artist NULLS FIRST, length NULLS FIRST, log_file NULLS FIRST) AS songplay_id,
       ts, sessionId AS session_id, itemInSession AS item_in_session, userId AS user_id, song
FROM play_log WHERE page = 'NextSong'
"""

REPEATED_PLAY_KEYS_SQL = """
SELECT md5(CAST(sessionId AS VARCHAR) || strftime(epoch_ms((ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       count(*) AS plays
FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionId IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

USERS_FIRST_NAMES_LAST_LEVEL_SQL = """
WITH p AS (SELECT * FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''),
f AS (SELECT userId, firstName, lastName, gender FROM p QUALIFY row_number() OVER (PARTITION BY userId
        ORDER BY log_file NULLS FIRST, ts NULLS FIRST, sessionId NULLS FIRST, itemInSession NULLS FIRST,
                 firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST) = 1),
l AS (SELECT userId, level FROM p QUALIFY row_number() OVER (PARTITION BY userId
        ORDER BY log_file DESC NULLS LAST, ts DESC NULLS LAST, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST,
                 level DESC NULLS LAST) = 1)
SELECT f.userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM f JOIN l USING (userId)
"""

FIRST_RECORD_PER_SONG_SQL = """
SELECT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY duration NULLS FIRST, title NULLS FIRST,
                                                          artist_id NULLS FIRST, year NULLS FIRST) = 1
"""

ARTISTS_LOADED_TWICE_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL
"""

LISTENER_SONG_TITLES_SQL = _EXACT_MATCH + """,
u AS (SELECT userId AS user_id, firstName AS first_name, lastName AS last_name
      FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
      QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, sessionId DESC NULLS LAST,
                                 itemInSession DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST,
                                 gender DESC NULLS LAST, level DESC NULLS LAST) = 1),
d AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
SELECT u.first_name, u.last_name, d.title FROM f JOIN u ON f.user_id = u.user_id JOIN d ON f.song_id = d.song_id
WHERE f.song_id IS NOT NULL
"""

PLAYS_PER_TITLE_SQL = _EXACT_MATCH + """,
d AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
SELECT d.title, count(*) AS plays FROM f JOIN d ON f.song_id = d.song_id WHERE f.song_id IS NOT NULL
GROUP BY d.title ORDER BY plays, title
"""

_LAST_BY_ARRIVAL = """ORDER BY log_file DESC NULLS LAST, ts DESC NULLS LAST, sessionId DESC NULLS LAST,
                              itemInSession DESC NULLS LAST"""

SONG_AT_SESSION_23_ITEM_2_SQL = f"""
SELECT artist, song, CAST(length AS DECIMAL(18,5)) AS length FROM play_log
WHERE artist IS NOT NULL AND artist <> '' AND sessionId = 23 AND itemInSession = 2
QUALIFY row_number() OVER ({_LAST_BY_ARRIVAL}, artist DESC NULLS LAST, song DESC NULLS LAST,
                              CAST(length AS DECIMAL(18,5)) DESC NULLS LAST) = 1
"""

USER_42_FIRST_SESSION_SQL = f"""
WITH r AS (SELECT * FROM play_log WHERE artist IS NOT NULL AND artist <> ''
           AND TRY_CAST(userId AS INTEGER) = 42 AND regexp_matches(userId, '^[+-]?[0-9]+$')),
s AS (SELECT * FROM r WHERE sessionId = (SELECT min(sessionId) FROM r))
SELECT itemInSession AS item_in_session, artist, song, firstName AS first_name, lastName AS last_name
FROM s QUALIFY row_number() OVER (PARTITION BY itemInSession {_LAST_BY_ARRIVAL}, artist DESC NULLS LAST,
                                   song DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST) = 1
ORDER BY item_in_session
"""

LISTENERS_OF_TOP_SONG_SQL = f"""
WITH r AS (SELECT * FROM play_log WHERE artist IS NOT NULL AND artist <> ''),
t AS (SELECT song FROM r WHERE song IS NOT NULL GROUP BY song ORDER BY count(*) DESC, song ASC LIMIT 1),
u AS (SELECT *, CAST(userId AS INTEGER) AS uid FROM r
      WHERE song = (SELECT song FROM t) AND regexp_matches(userId, '^[+-]?[0-9]+$')
        AND TRY_CAST(userId AS INTEGER) IS NOT NULL)
SELECT uid AS user_id, firstName AS first_name, lastName AS last_name
FROM u QUALIFY row_number() OVER (PARTITION BY uid {_LAST_BY_ARRIVAL}, firstName DESC NULLS LAST,
                                   lastName DESC NULLS LAST) = 1
"""

SESSION_ITEM_TABLE_SQL = f"""
SELECT sessionId AS session_id, itemInSession AS item_in_session, artist, song,
       CAST(length AS DECIMAL(18,5)) AS length
FROM play_log WHERE artist IS NOT NULL AND artist <> ''
QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession {_LAST_BY_ARRIVAL}, artist DESC NULLS LAST,
                           song DESC NULLS LAST, CAST(length AS DECIMAL(18,5)) DESC NULLS LAST) = 1
"""

SONG_LINE_COUNTS_SQL = """
SELECT song, count(*) AS n FROM play_log WHERE song IS NOT NULL GROUP BY song
"""

PLAY_LENGTH_SUMMARY_SQL = """
SELECT count(length) AS n, avg(length) AS mean, stddev_samp(length) AS stddev,
       min(length) AS min, max(length) AS max FROM play_log
"""

STAGED_EVENTS_SQL = """
SELECT artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
       CAST(length AS DOUBLE) AS length, level, location, method, page, CAST(registration AS BIGINT) AS registration,
       CAST(sessionId AS INTEGER) AS sessionId, song, CAST(status AS INTEGER) AS status, CAST(ts AS BIGINT) AS ts,
       userAgent,
       CASE WHEN regexp_matches(userId, '^[+-]?[0-9]+$') THEN TRY_CAST(userId AS INTEGER) END AS userId
FROM play_log
"""

EVENTS_WITH_ARTIST_SQL = """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM play_log WHERE artist IS NOT NULL AND artist <> ''
"""

STAR_CHECKS_SQL = _EXACT_MATCH + """,
users AS (SELECT userId AS user_id FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
          GROUP BY userId),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog),
times AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL),
report("check", table_name, column_name, observed, expected) AS (
  SELECT 'has_rows', 'songplays', '', (SELECT count(*) FROM f), 1 UNION ALL
  SELECT 'has_rows', 'users', '', (SELECT count(*) FROM users), 1 UNION ALL
  SELECT 'has_rows', 'songs', '', (SELECT count(*) FROM songs), 1 UNION ALL
  SELECT 'has_rows', 'artists', '', (SELECT count(*) FROM artists), 1 UNION ALL
  SELECT 'has_rows', 'time', '', (SELECT count(*) FROM times), 1 UNION ALL
  SELECT 'not_null', 'songplays', 'start_time', (SELECT count(*) FROM f WHERE start_time IS NULL), 0 UNION ALL
  SELECT 'not_null', 'users', 'user_id', (SELECT count(*) FROM users WHERE user_id IS NULL), 0 UNION ALL
  SELECT 'not_null', 'songs', 'song_id', (SELECT count(*) FROM songs WHERE song_id IS NULL), 0 UNION ALL
  SELECT 'not_null', 'artists', 'artist_id', (SELECT count(*) FROM artists WHERE artist_id IS NULL), 0 UNION ALL
  SELECT 'unique', 'users', 'user_id',
         (SELECT count(*) FROM (SELECT user_id FROM users GROUP BY 1 HAVING count(*) > 1)), 0 UNION ALL
  SELECT 'unique', 'songs', 'song_id',
         (SELECT count(*) FROM (SELECT song_id FROM songs GROUP BY 1 HAVING count(*) > 1)), 0 UNION ALL
  SELECT 'unique', 'artists', 'artist_id',
         (SELECT count(*) FROM (SELECT artist_id FROM artists GROUP BY 1 HAVING count(*) > 1)), 0 UNION ALL
  SELECT 'unique', 'time', 'start_time',
         (SELECT count(*) FROM (SELECT start_time FROM times GROUP BY 1 HAVING count(*) > 1)), 0 UNION ALL
  SELECT 'foreign_key', 'songplays', 'user_id', (SELECT count(*) FROM f WHERE user_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = f.user_id)), 0 UNION ALL
  SELECT 'foreign_key', 'songplays', 'song_id', (SELECT count(*) FROM f WHERE song_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM songs s WHERE s.song_id = f.song_id)), 0 UNION ALL
  SELECT 'foreign_key', 'songplays', 'artist_id', (SELECT count(*) FROM f WHERE artist_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = f.artist_id)), 0 UNION ALL
  SELECT 'foreign_key', 'songplays', 'start_time', (SELECT count(*) FROM f WHERE start_time IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM times t WHERE t.start_time = f.start_time)), 0)
SELECT "check", table_name, column_name, CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected,
       CASE WHEN "check" = 'has_rows' THEN observed >= expected ELSE observed = expected END AS passed
FROM report
"""

STAGED_EVENT_COLUMN_TYPES_SQL = """
SELECT CAST(position AS INTEGER) AS position, column_name, data_type FROM (VALUES
  (1, 'artist', 'string'), (2, 'auth', 'string'), (3, 'firstName', 'string'), (4, 'gender', 'string'),
  (5, 'itemInSession', 'int'), (6, 'lastName', 'string'), (7, 'length', 'double'), (8, 'level', 'string'),
  (9, 'location', 'string'), (10, 'method', 'string'), (11, 'page', 'string'), (12, 'registration', 'bigint'),
  (13, 'sessionId', 'int'), (14, 'song', 'string'), (15, 'status', 'int'), (16, 'ts', 'bigint'),
  (17, 'userAgent', 'string'), (18, 'userId', 'int')) AS t(position, column_name, data_type)
"""

WAREHOUSE_DIMENSION_ROWS_SQL = """
WITH found AS (
  SELECT DISTINCT 'users' AS table_name, TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name,
         lastName AS last_name, gender, level
  FROM play_log WHERE regexp_full_match(userId, '[+-]?[0-9]+') AND TRY_CAST(userId AS INTEGER) IS NOT NULL
  UNION ALL BY NAME
  SELECT DISTINCT 'songs' AS table_name, song_id, title, artist_id, year, duration FROM song_catalog
  UNION ALL BY NAME
  SELECT DISTINCT 'artists' AS table_name, artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog
  UNION ALL BY NAME
  SELECT DISTINCT 'time' AS table_name, ts AS start_time, hour(t)::INT AS hour, day(t)::INT AS day,
         week(t)::INT AS week, month(t)::INT AS month, year(t)::INT AS year, dayofweek(t)::INT AS weekday
  FROM (SELECT ts, make_timestamp(ts * 1000) AS t FROM play_log WHERE page = 'NextSong'))
SELECT table_name, user_id, first_name, last_name, gender, level, song_id, title, artist_id, year, duration, name,
       location, latitude, longitude, start_time, hour, day, week, month, weekday
FROM found
"""

NEWEST_SONGS_BY_KEY_SQL = """
WITH k AS (SELECT DISTINCT ON (year, artist_name, title) year, artist_name, title, song_id, duration FROM song_catalog
           ORDER BY year, artist_name, title, song_id DESC NULLS LAST, duration DESC NULLS LAST),
f AS (SELECT year, artist_name, title FROM k ORDER BY year DESC NULLS LAST, artist_name NULLS LAST, title NULLS LAST LIMIT 1),
r AS (SELECT 1 AS request, year, NULL AS artist_name, NULL AS title FROM f
      UNION ALL SELECT 2, year, artist_name, NULL FROM f UNION ALL SELECT 3, year, artist_name, title FROM f)
SELECT r.request, k.* FROM r JOIN k ON k.year = r.year AND (r.artist_name IS NULL OR k.artist_name = r.artist_name)
  AND (r.title IS NULL OR k.title = r.title)
"""

CATALOG_SONG_OF_PLAYS_SQL = r"""
WITH p AS (SELECT song, artist, length, count(*) AS plays FROM play_log WHERE page = 'NextSong' GROUP BY 1, 2, 3),
plain AS (SELECT *, trim(regexp_replace(nfc_normalize(lower(title)), '\s+', ' ', 'g')) AS t,
                 trim(regexp_replace(nfc_normalize(lower(artist_name)), '\s+', ' ', 'g')) AS a FROM song_catalog),
asked AS (SELECT *, trim(regexp_replace(nfc_normalize(lower(song)), '\s+', ' ', 'g')) AS t,
                 trim(regexp_replace(nfc_normalize(lower(artist)), '\s+', ' ', 'g')) AS a FROM p),
found AS (SELECT asked.song, asked.artist, asked.length, c.song_id, abs(c.duration - asked.length) AS off,
                 c.title = asked.song AND c.artist_name = asked.artist AND c.duration = asked.length AS exact
  FROM asked JOIN plain c ON c.t = asked.t AND c.a = asked.a AND abs(c.duration - asked.length) <= 1),
best AS (SELECT DISTINCT ON (song, artist, length) * FROM found ORDER BY song, artist, length, exact DESC, off, song_id)
SELECT p.song, p.artist, p.length, p.plays,
       CASE WHEN b.exact THEN 'exact' WHEN b.song_id IS NOT NULL THEN 'near' ELSE 'none' END AS match, b.song_id
FROM p LEFT JOIN best b ON b.song = p.song AND b.artist = p.artist AND b.length = p.length
"""
