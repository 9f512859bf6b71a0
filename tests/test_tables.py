"""Jobs over the smallest given table set, compared with their reference SQL
run by DuckDB over the same Parquet files."""

from __future__ import annotations

import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import pytest

from starforge.plans import (
    agents,
    arrivals,
    arrivals_sql,
    bikes,
    bikes_sql,
    charts,
    clickstream,
    clickstream_sql,
    music,
    music_sql,
    repair,
    shop,
    shop_sql,
    weblog,
    weblog_sql,
)
from starforge.session import read_table, work_path


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


CASES = [
    ("plays_by_hour", lambda s, b: clickstream.plays_by_hour(music.read_log(s, b)), clickstream_sql.PLAYS_PER_HOUR_SQL),
    ("downgrade_phases", lambda s, b: clickstream.downgrade_phases(music.read_log(s, b)),
     clickstream_sql.DOWNGRADE_PHASE_PER_EVENT_SQL),
    ("songs_between_home_visits", lambda s, b: clickstream.songs_between_home_visits(music.read_log(s, b)),
     clickstream_sql.MEAN_SONGS_BETWEEN_HOME_VISITS_SQL),
    ("songs_between_last_home_visits",
     lambda s, b: clickstream.songs_between_last_home_visits(music.read_log(s, b)),
     clickstream_sql.MEAN_SONGS_BETWEEN_LAST_TWO_HOME_VISITS_SQL),
    ("dim_users", lambda s, b: music.dim_users(music.read_log(s, b)), music_sql.USERS_AT_LATEST_PLAY_SQL),
    ("dim_time", lambda s, b: music.dim_time(music.read_log(s, b)), music_sql.PLAY_START_TIMES_SQL),
    ("fact_plays_hashed", lambda s, b: music.fact_plays_hashed(music.read_log(s, b), music.read_catalog(s, b)),
     music_sql.HASHED_PLAYS_SQL),
    ("play_sequence_keys", lambda s, b: music.play_sequence_keys(music.read_log(s, b)), music_sql.PLAY_SEQUENCE_SQL),
    ("song_popularity", lambda s, b: music.song_popularity(
        music.fact_plays(music.read_log(s, b), music.read_catalog(s, b)), music.dim_songs(music.read_catalog(s, b))),
     music_sql.PLAYS_PER_TITLE_SQL),
    ("parse_access_log", lambda s, b: weblog.parse_access_log(read_table(s, b, "access_lines")),
     weblog_sql.PARSED_ACCESS_LOG_SQL),
    ("code_tables", lambda s, b: arrivals.code_tables(read_table(s, b, "label_lines")),
     arrivals_sql.CODE_TABLE_ROWS_SQL),
    ("fact_arrivals", lambda s, b: arrivals.fact_arrivals(
        arrivals.clean_arrivals(read_table(s, b, "arrival_records")),
        arrivals.code_dimensions(arrivals.code_tables(read_table(s, b, "label_lines")))),
     arrivals_sql.RESOLVED_ARRIVALS_SQL),
    ("station_traffic", lambda s, b: bikes.station_traffic(read_table(s, b, "bike_trips")),
     bikes_sql.DEPARTURES_AND_ARRIVALS_PER_STATION_SQL),
    ("cashier_third_normal_form", lambda s, b: shop.cashier_third_normal_form(read_table(s, b, "shop_transactions")),
     shop_sql.TRANSACTIONS_WITH_CASHIER_KEYS_SQL),
    ("bike_rebalancing", lambda s, b: bikes.bike_rebalancing(read_table(s, b, "bike_trips")), bikes_sql.BIKES_MOVED_SQL),
    ("visitors_present", lambda s, b: arrivals.visitors_present(read_table(s, b, "arrival_records"),
                                                                read_table(s, b, "label_lines")),
     arrivals_sql.VISITORS_PER_STATE_AND_DAY_SQL),
    ("weekly_song_chart", lambda s, b: charts.weekly_song_chart(music.read_log(s, b)), clickstream_sql.SONGS_OF_THE_WEEK_SQL),
    ("browser_versions", lambda s, b: agents.browser_versions(music.read_log(s, b), work_path(s, "agents")),
     clickstream_sql.PRODUCTS_IN_USER_AGENTS_SQL),
    ("play_catalog_repair", lambda s, b: repair.play_catalog_repair(music.read_log(s, b), music.read_catalog(s, b)),
     music_sql.CATALOG_SONG_OF_PLAYS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, base, duck, name, job, sql):
    got = Counter(tuple(_norm(x) for x in r) for r in job(spark, base).collect())
    want = Counter(tuple(_norm(x) for x in r) for r in duck.execute(sql).fetchall())
    assert got == want, name
