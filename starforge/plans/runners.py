"""Ready-to-run jobs: each reads its input tables from a folder of Parquet
tables (``{base}/{table}.parquet``) and returns the job's result DataFrame.

Jobs that write tables put them in a fresh folder below the shared checkpoint
folder of the session (see :func:`starforge.session.work_path`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.quality import stored_report
from starforge.plans import (
    agents,
    arrivals,
    bikes,
    catalog,
    charts,
    clickstream,
    erasure,
    listeners,
    music,
    recommendations,
    repair,
    shop,
    star_loads,
    summaries,
    text,
    visits,
    weblog,
)
from starforge.session import prepare, read_table, work_path


def _log(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return music.read_log(spark, base)


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return music.read_catalog(spark, base)


# ---------------------------------------------------------------- music

def run_dim_songs(spark: SparkSession, base: str) -> DataFrame:
    return music.dim_songs(_catalog(spark, base))


def run_dim_artists(spark: SparkSession, base: str) -> DataFrame:
    return music.dim_artists(_catalog(spark, base))


def run_dim_users(spark: SparkSession, base: str) -> DataFrame:
    return music.dim_users(_log(spark, base))


def run_dim_time(spark: SparkSession, base: str) -> DataFrame:
    return music.dim_time(_log(spark, base))


def run_fact_plays(spark: SparkSession, base: str) -> DataFrame:
    return music.fact_plays(_log(spark, base), _catalog(spark, base))


def run_fact_plays_lookup(spark: SparkSession, base: str) -> DataFrame:
    return music.fact_plays_lookup(_log(spark, base), _catalog(spark, base))


def run_fact_plays_hashed(spark: SparkSession, base: str) -> DataFrame:
    return music.fact_plays_hashed(_log(spark, base), _catalog(spark, base))


def run_fact_plays_by_title(spark: SparkSession, base: str) -> DataFrame:
    return music.fact_plays_by_title(_log(spark, base), _catalog(spark, base))


def run_play_sequence_keys(spark: SparkSession, base: str) -> DataFrame:
    return music.play_sequence_keys(_log(spark, base))


def run_play_key_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return music.play_key_duplicates(_log(spark, base))


def run_users_level_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the log's files into the users table in two batches."""
    return music.load_user_batches(_log(spark, base), work_path(spark, "users"))


def run_songs_insert_ignore(spark: SparkSession, base: str) -> DataFrame:
    out = work_path(spark, "songs_insert_ignore")
    catalog = _catalog(spark, base)
    music.artists_insert_ignore(None, catalog).write.parquet(f"{out}/artists")
    return music.songs_insert_ignore(None, catalog)


def run_artists_insert_missing(spark: SparkSession, base: str) -> DataFrame:
    """The artist table after loading the whole catalog twice into an empty table."""
    out = work_path(spark, "artists_insert_missing")
    catalog = _catalog(spark, base)
    first = music.artists_insert_missing(None, catalog)
    first.write.parquet(f"{out}/load1")
    second = music.artists_insert_missing(spark.read.parquet(f"{out}/load1"), catalog)
    second.write.parquet(f"{out}/load2")
    return spark.read.parquet(f"{out}/load2")


def run_user_playlist(spark: SparkSession, base: str) -> DataFrame:
    lg, cat = _log(spark, base), _catalog(spark, base)
    return music.user_playlist(music.fact_plays(lg, cat), music.dim_users(lg), music.dim_songs(cat))


def run_song_popularity(spark: SparkSession, base: str) -> DataFrame:
    lg, cat = _log(spark, base), _catalog(spark, base)
    return music.song_popularity(music.fact_plays(lg, cat), music.dim_songs(cat))


def run_song_at_session_item(spark: SparkSession, base: str) -> DataFrame:
    return music.song_at_session_item(_log(spark, base))


def run_session_playlist(spark: SparkSession, base: str) -> DataFrame:
    return music.session_playlist(_log(spark, base))


def run_song_listeners(spark: SparkSession, base: str) -> DataFrame:
    return music.song_listeners(_log(spark, base))


def run_song_title_counts(spark: SparkSession, base: str) -> DataFrame:
    return music.song_title_counts(_log(spark, base))


def run_play_length_stats(spark: SparkSession, base: str) -> DataFrame:
    return music.play_length_stats(_log(spark, base))


def run_consolidate_play_events(spark: SparkSession, base: str) -> DataFrame:
    return music.consolidate_play_events(_log(spark, base), work_path(spark, "event_datafile_new"))


def run_session_query_tables(spark: SparkSession, base: str) -> DataFrame:
    return music.session_query_tables(_log(spark, base), work_path(spark, "session_query_tables"))


def run_music_lake_etl(spark: SparkSession, base: str) -> DataFrame:
    """Build, write and check the music star; return the songplays as written."""
    return music.music_lake_etl(_log(spark, base), _catalog(spark, base), work_path(spark, "music_lake"))


def run_music_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Build the star and report all checks of it, whether or not they pass."""
    out = work_path(spark, "music_lake")
    star = music.build_lake_star(_log(spark, base), _catalog(spark, base), out)
    return stored_report(music.music_quality_report(star), f"{out}/quality_report")


def run_music_warehouse_etl(spark: SparkSession, base: str) -> DataFrame:
    out = work_path(spark, "music_warehouse")
    return music.music_warehouse_etl(_log(spark, base), _catalog(spark, base), out)["songplays"]


def run_music_scheduled_load(spark: SparkSession, base: str, day: str = "2018-11-15") -> DataFrame:
    """Load one day's log file (by file name, late rows included) and return its songplays."""
    out = work_path(spark, "music_scheduled")
    return music.music_scheduled_load(_log(spark, base), _catalog(spark, base), day, out)


def run_music_rowstore_load(spark: SparkSession, base: str) -> DataFrame:
    """Recreate the keyed tables in a fresh namespace, load them and return the songplays."""
    out = work_path(spark, "music_rowstore")
    namespace = "rowstore_" + out.rsplit("-", 1)[-1]
    tables = music.music_rowstore_load(_log(spark, base), _catalog(spark, base), namespace, out)
    return tables["songplays"]


def run_plays_clustered_write(spark: SparkSession, base: str) -> DataFrame:
    out = work_path(spark, "plays_clustered")
    table = "plays_clustered_" + out.rsplit("-", 1)[-1]
    return music.plays_clustered_write(_log(spark, base), _catalog(spark, base), table, out)


# ---------------------------------------------------------------- clickstream

def run_plays_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return clickstream.plays_by_hour(_log(spark, base))


def run_user_activity(spark: SparkSession, base: str) -> DataFrame:
    return clickstream.user_activity(_log(spark, base))


def run_downgrade_phases(spark: SparkSession, base: str) -> DataFrame:
    return clickstream.downgrade_phases(_log(spark, base))


def run_pages_not_visited(spark: SparkSession, base: str) -> DataFrame:
    return clickstream.pages_not_visited(_log(spark, base))


def run_logged_out_with_id(spark: SparkSession, base: str) -> DataFrame:
    return clickstream.logged_out_with_id(_log(spark, base))


def run_users_by_gender(spark: SparkSession, base: str) -> DataFrame:
    return clickstream.users_by_gender(_log(spark, base))


def run_most_played_artist(spark: SparkSession, base: str) -> DataFrame:
    return clickstream.most_played_artist(_log(spark, base))


def run_most_played_artist_ties(spark: SparkSession, base: str) -> DataFrame:
    return clickstream.most_played_artist_ties(_log(spark, base))


def run_songs_between_home_visits(spark: SparkSession, base: str) -> DataFrame:
    return clickstream.songs_between_home_visits(_log(spark, base))


def run_songs_between_home_visits_rows(spark: SparkSession, base: str) -> DataFrame:
    return clickstream.songs_between_home_visits_rows(_log(spark, base))


def run_songs_between_last_home_visits(spark: SparkSession, base: str) -> DataFrame:
    return clickstream.songs_between_last_home_visits(_log(spark, base))


def run_daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return clickstream.daily_active_users(_log(spark, base))


def run_session_summary(spark: SparkSession, base: str) -> DataFrame:
    return clickstream.session_summary(_log(spark, base))


# ---------------------------------------------------------------- web log and text

def _access(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return weblog.parse_access_log(read_table(spark, base, "access_lines"))


def run_parse_access_log(spark: SparkSession, base: str) -> DataFrame:
    return _access(spark, base)


def run_access_log_timestamps(spark: SparkSession, base: str) -> DataFrame:
    return weblog.access_log_timestamps(_access(spark, base))


def run_top_hosts(spark: SparkSession, base: str) -> DataFrame:
    return weblog.top_hosts(_access(spark, base))


def run_top_endpoints(spark: SparkSession, base: str) -> DataFrame:
    return weblog.top_endpoints(_access(spark, base))


def run_largest_responses(spark: SparkSession, base: str) -> DataFrame:
    return weblog.largest_responses(_access(spark, base))


def _posts(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, "forum_posts")


def run_word_count(spark: SparkSession, base: str) -> DataFrame:
    return text.word_count(_posts(spark, base))


def run_tag_tokens(spark: SparkSession, base: str) -> DataFrame:
    return text.tag_tokens(_posts(spark, base))


def run_proper_noun_counts(spark: SparkSession, base: str) -> DataFrame:
    return text.proper_noun_counts(text.tag_tokens(_posts(spark, base)))


# ---------------------------------------------------------------- record shop

def _shop(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, "shop_transactions")


def run_albums_first_normal_form(spark: SparkSession, base: str) -> DataFrame:
    return shop.albums_first_normal_form(_shop(spark, base))


def run_transactions_second_normal_form(spark: SparkSession, base: str) -> DataFrame:
    return shop.transactions_second_normal_form(_shop(spark, base), work_path(spark, "shop_2nf"))


def run_cashier_third_normal_form(spark: SparkSession, base: str) -> DataFrame:
    return shop.cashier_third_normal_form(_shop(spark, base), work_path(spark, "shop_3nf"))


def run_shop_sales_denormalized(spark: SparkSession, base: str) -> DataFrame:
    return shop.shop_sales_denormalized(_shop(spark, base), work_path(spark, "shop_denormalized"))


def run_sales_by_cashier(spark: SparkSession, base: str) -> DataFrame:
    return shop.sales_by_cashier(_shop(spark, base))


def run_purchases_above(spark: SparkSession, base: str) -> DataFrame:
    return shop.purchases_above(_shop(spark, base))


def run_customer_spend(spark: SparkSession, base: str) -> DataFrame:
    return shop.customer_spend(_shop(spark, base))


# ---------------------------------------------------------------- bikes

def _trips(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, "bike_trips")


def run_station_traffic(spark: SparkSession, base: str) -> DataFrame:
    return bikes.station_traffic(_trips(spark, base))


def run_younger_riders(spark: SparkSession, base: str) -> DataFrame:
    stored, year = bikes.store_riders(bikes.younger_riders(_trips(spark, base)),
                                      work_path(spark, "younger_riders"), latest=True)
    print(f"latest birth year of younger riders: {year}")
    return stored


def run_older_riders(spark: SparkSession, base: str) -> DataFrame:
    stored, year = bikes.store_riders(bikes.older_riders(_trips(spark, base)),
                                      work_path(spark, "older_riders"), latest=False)
    print(f"earliest birth year of older riders: {year}")
    return stored


def run_lifetime_rides(spark: SparkSession, base: str) -> DataFrame:
    return bikes.replace_summary(bikes.lifetime_rides(_trips(spark, base)), work_path(spark, "lifetime_rides"))


def run_city_station_counts(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    stations = read_table(spark, base, "bike_stations")
    return bikes.replace_summary(bikes.city_station_counts(stations), work_path(spark, "city_station_counts"))


def run_trip_duration_facts(spark: SparkSession, base: str) -> DataFrame:
    return bikes.replace_summary(bikes.trip_duration_facts(_trips(spark, base)),
                                 work_path(spark, "trip_duration_facts"))


def run_trips_month_load(spark: SparkSession, base: str, year: int = 2018, month: int = 6) -> DataFrame:
    """Load one month's trip file into the month-partitioned table and return that month."""
    return bikes.trips_month_load(_trips(spark, base), year, month, work_path(spark, "trips_by_month"))


def run_trips_backfill(spark: SparkSession, base: str, start: str = "2018-01",
                       end: str = "2018-12") -> DataFrame:
    """Load every monthly trip file from ``start`` to ``end`` in one job and return those months."""
    return bikes.trips_backfill(_trips(spark, base), start, end, work_path(spark, "trips_by_month"))


# ---------------------------------------------------------------- arrivals

def _codes(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return arrivals.stored_code_tables(read_table(spark, base, "label_lines"), work_path(spark, "code_tables"))


def _raw_arrivals(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return arrivals.read_arrival_records(spark, f"{base}/arrival_records.parquet")


def _fact(spark: SparkSession, base: str) -> DataFrame:
    return arrivals.fact_arrivals(arrivals.clean_arrivals(_raw_arrivals(spark, base)),
                                  arrivals.code_dimensions(_codes(spark, base)))


def run_code_tables(spark: SparkSession, base: str) -> DataFrame:
    return arrivals.code_tables(read_table(spark, base, "label_lines"))


def run_clean_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return arrivals.clean_arrivals(_raw_arrivals(spark, base))


def run_dim_demographics(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return arrivals.dim_demographics(read_table(spark, base, "city_demographics"))


def run_dim_airports(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return arrivals.dim_airports(read_table(spark, base, "airport_codes"))


def run_dim_countries(spark: SparkSession, base: str) -> DataFrame:
    return arrivals.dim_countries(_codes(spark, base))


def run_dim_ports(spark: SparkSession, base: str) -> DataFrame:
    return arrivals.dim_ports(_codes(spark, base))


def run_fact_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """The fact written partitioned by state code and read back."""
    out = work_path(spark, "fact_arrivals")
    written = arrivals.write_snowflake({"fact_arrivals": _fact(spark, base)}, out)
    return written["fact_arrivals"]


def run_visitors_by_country(spark: SparkSession, base: str) -> DataFrame:
    return arrivals.visitors_by_country(_fact(spark, base), arrivals.dim_countries(_codes(spark, base)))


def run_students_by_state(spark: SparkSession, base: str) -> DataFrame:
    return arrivals.students_by_state(_fact(spark, base), arrivals.section(_codes(spark, base), "visa"))


def run_students_vs_foreign_born(spark: SparkSession, base: str) -> DataFrame:
    demo = arrivals.dim_demographics(read_table(spark, base, "city_demographics"))
    return arrivals.students_vs_foreign_born(_fact(spark, base), arrivals.section(_codes(spark, base), "visa"),
                                             demo)


def run_busiest_airports(spark: SparkSession, base: str) -> DataFrame:
    airports = arrivals.dim_airports(read_table(spark, base, "airport_codes"))
    return arrivals.busiest_airports(_fact(spark, base), arrivals.section(_codes(spark, base), "mode"),
                                     airports)


def run_arrivals_by_port_month(spark: SparkSession, base: str) -> DataFrame:
    return arrivals.arrivals_by_port_month(_fact(spark, base), arrivals.dim_ports(_codes(spark, base)))


def _arrival_inputs(spark: SparkSession, base: str) -> list[DataFrame]:
    return [_raw_arrivals(spark, base),
            *[read_table(spark, base, t) for t in ("label_lines", "city_demographics", "airport_codes")]]


def run_arrivals_etl(spark: SparkSession, base: str) -> DataFrame:
    return arrivals.arrivals_etl(*_arrival_inputs(spark, base), work_path(spark, "arrivals_etl"))["fact_arrivals"]


def run_arrivals_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """Build the arrivals tables and report all checks of them, whether or not they pass."""
    out = work_path(spark, "arrivals_etl")
    written = arrivals.build_snowflake(*_arrival_inputs(spark, base), out)
    return stored_report(arrivals.arrivals_integrity_check(written), f"{out}/integrity_report")


def run_access_log_load(spark: SparkSession, base: str) -> DataFrame:
    return weblog.access_log_load(read_table(spark, base, "access_lines"), work_path(spark, "access_log"))


def run_listener_retention(spark: SparkSession, base: str) -> DataFrame:
    return listeners.listener_retention(_log(spark, base))


def run_user_level_history(spark: SparkSession, base: str) -> DataFrame:
    return listeners.user_level_history(_log(spark, base))


def run_song_recommendations(spark: SparkSession, base: str) -> DataFrame:
    return recommendations.song_recommendations(_log(spark, base), work_path(spark, "song_recommendations"))


def run_group_column_facts(spark: SparkSession, base: str) -> DataFrame:
    tables = {name: read_table(spark, base, name) for name, _, _ in summaries.COLUMN_FACTS}
    return summaries.group_column_facts(tables, summaries.COLUMN_FACTS, work_path(spark, "column_facts"))


STORED_STAR = {"songplays": "star_plays", "users": "star_users", "songs": "star_songs", "artists": "star_artists",
               "time": "star_times"}


def _stored_star(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base, table) for name, table in STORED_STAR.items()}


def run_star_append_and_replace(spark: SparkSession, base: str) -> DataFrame:
    out = work_path(spark, "star_loads")
    return star_loads.append_and_replace(_stored_star(spark, base), _log(spark, base), _catalog(spark, base),
                                         "star_" + out.rsplit("-", 1)[-1], out)


def run_music_star_update(spark: SparkSession, base: str) -> DataFrame:
    """Load the log into the stored star and return its users."""
    return star_loads.update_star(_stored_star(spark, base), _log(spark, base), _catalog(spark, base),
                                  work_path(spark, "star_update"))["users"]


def run_music_quality_failures(spark: SparkSession, base: str) -> DataFrame:
    """The quality report of the stored star, which has faults, and of an empty one."""
    star = _stored_star(spark, base)
    report = star_loads.quality_of_stars({"stored": star, "empty": {n: t.limit(0) for n, t in star.items()}})
    return stored_report(report, work_path(spark, "star_quality"))


def run_music_warehouse_dimensions(spark: SparkSession, base: str) -> DataFrame:
    tables, added = music.load_dimensions_twice(_log(spark, base), _catalog(spark, base),
                                                work_path(spark, "warehouse_dimensions"))
    for name, (first, second) in added.items():
        print(f"{name}: {first} rows added by the first load, {second} by the second")
    return tables


def run_trips_checked_load(spark: SparkSession, base: str) -> DataFrame:
    return bikes.trips_checked_load(read_table(spark, base, "bike_trips"), read_table(spark, base, "bike_stations"),
                                    work_path(spark, "trips_checked"))


def run_bike_rebalancing(spark: SparkSession, base: str) -> DataFrame:
    return bikes.bike_rebalancing(read_table(spark, base, "bike_trips"))


def run_web_visits(spark: SparkSession, base: str) -> DataFrame:
    return visits.web_visits(weblog.parse_access_log(read_table(spark, base, "access_lines")))


def run_catalog_key_lookups(spark: SparkSession, base: str) -> DataFrame:
    """Store the catalog by key, then look up its newest year, that year's first artist and their first song."""
    stored = catalog.store_catalog_by_key(_catalog(spark, base), work_path(spark, "catalog_by_key"))
    return catalog.look_up(stored, catalog.newest_requests(stored))


def run_play_catalog_repair(spark: SparkSession, base: str) -> DataFrame:
    return repair.play_catalog_repair(_log(spark, base), _catalog(spark, base))


def run_browser_versions(spark: SparkSession, base: str) -> DataFrame:
    return agents.browser_versions(_log(spark, base), work_path(spark, "browser_versions"))


def run_weekly_song_chart(spark: SparkSession, base: str) -> DataFrame:
    return charts.weekly_song_chart(_log(spark, base))


def run_visitors_present(spark: SparkSession, base: str) -> DataFrame:
    return arrivals.visitors_present(_raw_arrivals(spark, base), read_table(spark, base, "label_lines"))


def run_listener_erasure(spark: SparkSession, base: str) -> DataFrame:
    """Store plays, users and activity log, then erase one listener from all three."""
    columns = {"star_plays": "user_id", "star_users": "user_id", "play_log": "userId"}
    tables = erasure.ListenerTables(spark, "listeners_" + work_path(spark, "x").rsplit("-", 1)[-1], columns)
    for name in columns:
        tables.store(name, read_table(spark, base, name))
    return tables.erase(["42"])


# ---------------------------------------------------------------- sources

SOURCE_TABLES = ["play_log", "song_catalog", "bike_trips", "bike_stations", "arrival_records", "label_lines",
                 "city_demographics", "airport_codes", "access_lines", "shop_transactions", "forum_posts"]


SOURCE_ROW_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in SOURCE_TABLES]
    + ["SELECT 'play_log:NextSong' AS table_name, count(*) AS n_rows FROM play_log WHERE page = 'NextSong'"])


def run_source_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per raw input table plus the plays in the log."""
    from functools import reduce

    from pyspark.sql import functions as F

    prepare(spark)
    counts = [read_table(spark, base, t).agg(F.lit(t).alias("table_name"),
                                             F.count(F.lit(1)).alias("n_rows"))
              for t in SOURCE_TABLES]
    counts.append(music.plays(_log(spark, base)).agg(F.lit("play_log:NextSong").alias("table_name"),
                                                     F.count(F.lit(1)).alias("n_rows")))
    return reduce(lambda a, b: a.unionByName(b), counts)
