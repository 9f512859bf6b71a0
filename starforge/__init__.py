"""starforge: dimensional modelling, keyed loads, quality checks and analytic
queries written as Spark DataFrame / SQL / Structured Streaming jobs.

Subpackages:

- ``sources``    readers for raw files and sinks for tables
- ``functions``  column expressions shared by the jobs
- ``operators``  keyed loads, surrogate keys, joins, windows, OLAP and checks
- ``plans``      the jobs and named queries of each subject area
- ``streaming``  incremental file-stream loads
"""

__version__ = "0.1.0"
