"""Reference SQL (DuckDB dialect) for the access-log queries."""

_PARSED = r"""
WITH m AS (
  SELECT value, regexp_matches(value, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)') AS ok
  FROM access_lines
), p AS (
  SELECT
    CASE WHEN ok THEN regexp_extract(value, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)',
      ['host', 'client_identd', 'user_id', 'date_time', 'method', 'endpoint', 'protocol', 'code', 'size']) END AS g,
    coalesce(ok, false) AS parsed
  FROM m
)
"""

PARSED_ACCESS_LOG_SQL = _PARSED + r"""
SELECT g.host, g.client_identd, g.user_id, g.date_time, g.method, g.endpoint, g.protocol,
       CAST(g.code AS INTEGER) AS response_code,
       CASE WHEN g.size = '-' THEN 0 WHEN regexp_matches(g.size, '^[+-]?[0-9]+$') THEN TRY_CAST(g.size AS BIGINT) END AS content_size,
       parsed
FROM p
"""

ACCESS_TIMES_UTC_SQL = _PARSED + r"""
SELECT g.host, g.date_time,
       CAST(timezone('UTC', try_strptime(g.date_time, '%d/%b/%Y:%H:%M:%S %z')) AS TIMESTAMP) AS ts
FROM p WHERE parsed
"""

TOP_TEN_HOSTS_SQL = _PARSED + r"""
SELECT g.host AS host, count(*) AS requests FROM p WHERE parsed
GROUP BY 1 ORDER BY requests DESC, host ASC LIMIT 10
"""

TOP_TEN_ENDPOINTS_SQL = _PARSED + r"""
SELECT g.endpoint AS endpoint, count(*) AS requests FROM p WHERE parsed
GROUP BY 1 ORDER BY requests DESC, endpoint ASC LIMIT 10
"""

TEN_LARGEST_RESPONSES_SQL = _PARSED + r"""
SELECT endpoint, content_size FROM (
  SELECT g.endpoint AS endpoint,
         CASE WHEN g.size = '-' THEN 0 WHEN regexp_matches(g.size, '^[+-]?[0-9]+$') THEN TRY_CAST(g.size AS BIGINT) END AS content_size
  FROM p WHERE parsed)
WHERE content_size IS NOT NULL ORDER BY content_size DESC, endpoint ASC LIMIT 10
"""
