"""Reference SQL (DuckDB) for song recommendations."""

RELATED_SONGS_PER_LISTENER_SQL = """
WITH h AS (SELECT DISTINCT userId AS u, sessionId AS s, artist AS a, song AS t FROM play_log
           WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AND userId <> ''),
p AS (SELECT x.a, x.t, y.a AS na, y.t AS nt, count(*) AS strength
      FROM h x JOIN h y ON x.u = y.u AND x.s IS NOT DISTINCT FROM y.s AND (x.a <> y.a OR x.t <> y.t)
      GROUP BY ALL),
n AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY a, t ORDER BY strength DESC, na, nt) <= 10),
o AS (SELECT DISTINCT u, a, t FROM h),
c AS (SELECT o.u, n.na AS a, n.nt AS t, sum(strength) AS score FROM o JOIN n USING (a, t) GROUP BY ALL)
SELECT u AS user_id, CAST(row_number() OVER (PARTITION BY u ORDER BY score DESC, a, t) AS INTEGER) AS rank,
       a AS artist, t AS song, CAST(score AS BIGINT) AS score
FROM c ANTI JOIN o USING (u, a, t)
QUALIFY rank <= 10
"""
