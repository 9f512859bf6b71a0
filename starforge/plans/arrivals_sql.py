"""Reference SQL (DuckDB dialect) for the arrivals queries, over the raw
``label_lines``, ``arrival_records``, ``city_demographics`` and
``airport_codes`` tables."""

_STRIP = ("regexp_replace(regexp_replace(regexp_replace({x}, '^[ \\t]+|[ \\t]+$', '', 'g'), "
          "'^''+|''+$', '', 'g'), '^[ \\t]+|[ \\t]+$', '', 'g')")

_CODES = f"""
WITH markers(section, marker) AS (VALUES ('country', 'I94CIT & I94RES'), ('port', 'I94PORT'),
    ('mode', 'I94MODE'), ('state', 'I94ADDR'), ('visa', 'I94VISA')),
located AS (SELECT l.line_no, l.value, m.section, m.marker FROM label_lines l CROSS JOIN markers m),
starts AS (SELECT section, marker, line_no AS start_line, strpos(value, marker) AS start_at FROM located
           WHERE strpos(value, marker) > 0 QUALIFY row_number() OVER (PARTITION BY section ORDER BY line_no) = 1),
spans AS (
  SELECT l.line_no, l.value, l.section, s.start_line, s.start_at,
         CASE WHEN l.line_no = s.start_line THEN
              CASE WHEN strpos(substr(l.value, s.start_at + length(s.marker)), ';') > 0
                   THEN strpos(substr(l.value, s.start_at + length(s.marker)), ';') + s.start_at + length(s.marker) - 1
                   ELSE 0 END
              ELSE strpos(l.value, ';') END AS semi_at
  FROM located l JOIN starts s ON l.section = s.section WHERE l.line_no >= s.start_line),
section_ends AS (SELECT section, line_no AS end_line, semi_at AS end_at FROM spans WHERE semi_at > 0
         QUALIFY row_number() OVER (PARTITION BY section ORDER BY line_no) = 1),
body AS (
  SELECT s.section,
         substr(s.value, CASE WHEN s.line_no = s.start_line THEN s.start_at ELSE 1 END,
                (CASE WHEN s.line_no = e.end_line THEN e.end_at ELSE length(s.value) + 1 END)
                - (CASE WHEN s.line_no = s.start_line THEN s.start_at ELSE 1 END)) AS piece
  FROM spans s LEFT JOIN section_ends e ON s.section = e.section
  WHERE e.end_line IS NULL OR s.line_no <= e.end_line),
codes AS (
  SELECT section, {_STRIP.format(x="split_part(piece, '=', 1)")} AS code,
         {_STRIP.format(x="split_part(piece, '=', 2)")} AS label
  FROM body WHERE regexp_matches(piece, '^\\s') AND contains(piece, '=')),
countries AS (
  SELECT DISTINCT code AS country_code,
         regexp_replace(label, '^No Country.*|INVALID.*|Collapsed.*', 'INVALID') AS country_name
  FROM codes WHERE section = 'country'),
ports AS (
  SELECT DISTINCT code AS port_code,
         regexp_replace(label, '^No PORT Code.*|Collapsed.*', 'INVALID') AS port_name,
         CASE WHEN contains(label, ',') THEN regexp_replace(split_part(label, ',', 1), '^\\s+|\\s+$', '', 'g') END AS city_name,
         CASE WHEN contains(label, ',') THEN regexp_replace(split_part(label, ',', 2), '^\\s+|\\s+$', '', 'g') END AS state_code
  FROM codes WHERE section = 'port'),
clean AS (
  SELECT DISTINCT CAST(i94yr AS INTEGER) AS year_of_entry, CAST(i94mon AS INTEGER) AS month_of_entry,
         CAST(CAST(i94cit AS BIGINT) AS VARCHAR) AS country_of_origin_code,
         CAST(CAST(i94res AS BIGINT) AS VARCHAR) AS country_of_residence_code,
         i94addr AS us_address_state_code, i94port AS port_of_entry_code,
         CAST(CAST(i94mode AS BIGINT) AS VARCHAR) AS travel_mode_code,
         CAST(CAST(i94visa AS BIGINT) AS VARCHAR) AS visa_mode_code, airline, visatype AS visa_type
  FROM arrival_records),
fact AS (
  SELECT c.year_of_entry, c.month_of_entry, c.country_of_origin_code, c.country_of_residence_code,
         c.us_address_state_code, c.port_of_entry_code, c.travel_mode_code, c.visa_mode_code
  FROM clean c
  JOIN countries o ON c.country_of_origin_code = o.country_code
  JOIN countries r ON c.country_of_residence_code = r.country_code
  JOIN (SELECT code FROM codes WHERE section = 'state') st ON c.us_address_state_code = st.code
  JOIN (SELECT port_code FROM ports) p ON c.port_of_entry_code = p.port_code
  JOIN (SELECT code FROM codes WHERE section = 'mode') mo ON c.travel_mode_code = mo.code
  JOIN (SELECT code FROM codes WHERE section = 'visa') vi ON c.visa_mode_code = vi.code)
"""

CODE_TABLE_ROWS_SQL = _CODES + "SELECT section, code, label FROM codes"

COUNTRY_CODES_SQL = _CODES + "SELECT country_code, country_name FROM countries"

PORT_CODES_SQL = _CODES + "SELECT port_code, port_name, city_name, state_code FROM ports"

CLEANED_ARRIVALS_SQL = _CODES + "SELECT * FROM clean"

RESOLVED_ARRIVALS_SQL = _CODES + "SELECT * FROM fact"

ARRIVALS_PER_RESIDENCE_COUNTRY_SQL = _CODES + """
SELECT c.country_name, count(*) AS visitors FROM fact f JOIN countries c ON f.country_of_residence_code = c.country_code
GROUP BY 1 ORDER BY visitors DESC
"""

STUDENTS_PER_STATE_SQL = _CODES + """
SELECT f.us_address_state_code, count(*) AS students
FROM fact f JOIN codes v ON v.section = 'visa' AND f.visa_mode_code = v.code AND v.label = 'Student'
GROUP BY 1 ORDER BY students DESC
"""

STUDENTS_BESIDE_FOREIGN_BORN_SQL = _CODES + """,
s AS (SELECT f.us_address_state_code, count(*) AS n
      FROM fact f JOIN codes v ON v.section = 'visa' AND f.visa_mode_code = v.code AND v.label = 'Student'
      GROUP BY 1),
d AS (SELECT state_code, CAST(sum(foreign_born) AS BIGINT) AS fb FROM
      (SELECT DISTINCT city, state_code, total_population, foreign_born FROM city_demographics) GROUP BY 1)
SELECT s.us_address_state_code, s.n AS number_of_visitors, d.state_code, d.fb AS number_of_foreign_born
FROM s LEFT JOIN d ON s.us_address_state_code = d.state_code
"""

AIR_ARRIVALS_PER_AIRPORT_SQL = _CODES + """,
a AS (SELECT DISTINCT ident AS id, name AS airport_name, coalesce(iata_code, local_code) AS airport_code
      , CASE WHEN contains(iso_region, '-') THEN split_part(iso_region, '-', 2) END AS state_code
      FROM airport_codes WHERE iso_country = 'US' AND coalesce(iata_code, local_code) IS NOT NULL)
SELECT a.airport_name, count(*) AS visitors
FROM fact f JOIN codes m ON m.section = 'mode' AND f.travel_mode_code = m.code AND m.label = 'Air'
JOIN a ON f.port_of_entry_code = a.airport_code
GROUP BY 1 ORDER BY visitors DESC
"""

DEMOGRAPHIC_CITIES_SQL = """
SELECT DISTINCT city, state_code, total_population, foreign_born FROM city_demographics
"""

DOMESTIC_AIRPORTS_SQL = """
SELECT DISTINCT ident AS id, name AS airport_name, coalesce(iata_code, local_code) AS airport_code,
       CASE WHEN contains(iso_region, '-') THEN split_part(iso_region, '-', 2) END AS state_code
FROM airport_codes WHERE iso_country = 'US' AND coalesce(iata_code, local_code) IS NOT NULL
"""

SNOWFLAKE_CHECKS_SQL = _CODES + """,
airports AS (SELECT DISTINCT ident AS id, name AS airport_name, coalesce(iata_code, local_code) AS airport_code,
                    CASE WHEN contains(iso_region, '-') THEN split_part(iso_region, '-', 2) END AS state_code
             FROM airport_codes WHERE iso_country = 'US' AND coalesce(iata_code, local_code) IS NOT NULL),
demo AS (SELECT DISTINCT city, state_code, total_population, foreign_born FROM city_demographics),
counts(t, n) AS (
  SELECT 'fact_arrivals', count(*) FROM fact UNION ALL
  SELECT 'dim_countries', count(*) FROM countries UNION ALL
  SELECT 'dim_ports', count(*) FROM ports UNION ALL
  SELECT 'dim_modes', count(*) FROM codes WHERE section = 'mode' UNION ALL
  SELECT 'dim_states', count(*) FROM codes WHERE section = 'state' UNION ALL
  SELECT 'dim_visas', count(*) FROM codes WHERE section = 'visa' UNION ALL
  SELECT 'dim_airports', count(*) FROM airports UNION ALL
  SELECT 'dim_demographics', count(*) FROM demo),
orphans(c, n) AS (
  SELECT 'country_of_origin_code', count(*) FROM fact f
    WHERE NOT EXISTS (SELECT 1 FROM countries d WHERE d.country_code = f.country_of_origin_code) UNION ALL
  SELECT 'country_of_residence_code', count(*) FROM fact f
    WHERE NOT EXISTS (SELECT 1 FROM countries d WHERE d.country_code = f.country_of_residence_code) UNION ALL
  SELECT 'port_of_entry_code', count(*) FROM fact f
    WHERE NOT EXISTS (SELECT 1 FROM ports d WHERE d.port_code = f.port_of_entry_code) UNION ALL
  SELECT 'travel_mode_code', count(*) FROM fact f
    WHERE NOT EXISTS (SELECT 1 FROM codes d WHERE d.section = 'mode' AND d.code = f.travel_mode_code) UNION ALL
  SELECT 'us_address_state_code', count(*) FROM fact f
    WHERE NOT EXISTS (SELECT 1 FROM codes d WHERE d.section = 'state' AND d.code = f.us_address_state_code) UNION ALL
  SELECT 'visa_mode_code', count(*) FROM fact f
    WHERE NOT EXISTS (SELECT 1 FROM codes d WHERE d.section = 'visa' AND d.code = f.visa_mode_code))
SELECT 'has_rows' AS "check", t AS table_name, '' AS column_name, CAST(n AS BIGINT) AS observed,
       CAST(1 AS BIGINT) AS expected, n >= 1 AS passed FROM counts
UNION ALL
SELECT 'foreign_key', 'fact_arrivals', c, CAST(n AS BIGINT), CAST(0 AS BIGINT), n = 0 FROM orphans
"""

ARRIVALS_PER_PORT_AND_MONTH_SQL = _CODES + """
SELECT p.port_name, f.year_of_entry, f.month_of_entry, count(*) AS arrivals
FROM fact f JOIN ports p ON f.port_of_entry_code = p.port_code
GROUP BY 1, 2, 3
"""

VISITORS_PER_STATE_AND_DAY_SQL = _CODES + """,
stays AS (SELECT DISTINCT ON (cicid) arrdate, depdate,
    CASE WHEN i94addr IN (SELECT code FROM codes WHERE section = 'state') THEN i94addr ELSE '99' END AS state_code
  FROM arrival_records WHERE depdate IS NOT NULL AND NOT isnan(depdate)),
days AS (SELECT state_code, unnest(range(arrdate::INTEGER, depdate::INTEGER + 1)) AS d FROM stays)
SELECT DATE '1960-01-01' + d::INTEGER AS day, state_code, count(*) AS visitors FROM days GROUP BY 1, 2
"""
