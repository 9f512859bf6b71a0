"""Reference SQL (DuckDB dialect) for the text queries."""

TITLE_WORD_COUNTS_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(string_split(data.title, ' ')) AS word FROM forum_posts WHERE data.title IS NOT NULL)
GROUP BY word
"""
