"""The subject-area jobs on rows written here, covering the decisions that
the data alone does not pin down (ties, NULLs, blanks, repeats, calendars)."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from starforge.plans import arrivals, bikes, clickstream, music, rentals, shop, weblog
from starforge.plans.music import CATALOG_SCHEMA, PLAY_LOG_SCHEMA
from tests.helpers import rows

NOV1 = 1541030400000  # 2018-11-01T00:00:00Z in epoch milliseconds


def log_row(**kw):
    base = dict(artist=None, auth="Logged In", firstName="Ann", gender="F", itemInSession=0, lastName="Lee",
                length=None, level="free", location="Here, XX", method="PUT", page="NextSong",
                registration=1, sessionId=1, song=None, status=200, ts=NOV1, userAgent="agent",
                userId="7", log_file="log_data/2018/11/2018-11-01-events.json")
    base.update(kw)
    return tuple(base[f.name] for f in PLAY_LOG_SCHEMA.fields)


def catalog_row(**kw):
    base = dict(song_id="S1", title="Song", year=0, duration=200.0, num_songs=1, artist_id="A1",
                artist_name="Band", artist_location="", artist_latitude=None, artist_longitude=None)
    base.update(kw)
    return tuple(base[f.name] for f in CATALOG_SCHEMA.fields)


@pytest.fixture()
def music_data(spark):
    # invented listeners and songs, made up for the test
    log = spark.createDataFrame([
        log_row(song="Song", artist="Band", length=200.0, ts=NOV1, level="free"),
        log_row(song="Song", artist="Band", length=200.0, ts=NOV1, level="free"),          # exact repeat
        log_row(song="Song", artist="Band", length=200.25, ts=NOV1 + 400, itemInSession=1, level="paid"),
        log_row(song="Other", artist="Band", length=10.0, ts=NOV1 + 500, itemInSession=2, userId=""),
        log_row(page="Home", ts=NOV1 + 600, itemInSession=3),
        log_row(song="Song", artist="Band", length=200.0, userId="9", firstName="Bo", sessionId=2,
                ts=1546214400000, log_file="log_data/2018/12/2018-12-31-events.json"),   # Monday, ISO week 1
        log_row(song="Song", artist="Band", length=199.6, userId="9", firstName="Bo", sessionId=2,
                ts=1541894400000 + 5, itemInSession=1),                                   # a Sunday
    ], PLAY_LOG_SCHEMA)
    catalog = spark.createDataFrame([
        catalog_row(), catalog_row(),                                                      # repeated record
        catalog_row(song_id="S0", artist_id="A2", artist_name="Band"),                     # second match
        catalog_row(song_id="S2", title="Other", duration=10.4, artist_id="A1", artist_name="Band "),
    ], CATALOG_SCHEMA)
    return log, catalog


def test_dim_users_takes_latest_level_and_skips_blank_user(music_data):
    log, _ = music_data
    assert rows(music.dim_users(log)) == [("7", "Ann", "Lee", "F", "paid"), ("9", "Bo", "Lee", "F", "free")]


def test_dim_time_calendar_parts(music_data):
    log, _ = music_data
    got = {r["start_time"]: r for r in music.dim_time(log).collect()}
    dec31 = got[dt.datetime(2018, 12, 31)]
    assert (dec31["week"], dec31["weekday"], dec31["year"]) == (1, 2, 2018)
    sunday = got[dt.datetime(2018, 11, 11, 0, 0, 0, 5000)]
    assert sunday["weekday"] == 1
    assert len(got) == 5


def test_fact_plays_variants(music_data):
    log, catalog = music_data
    exact = music.fact_plays(log, catalog)
    # two catalog songs match the exact plays, so each exact play gives two rows
    assert exact.count() == 2 * 2 + 1 + 1 + 2 + 1
    # every event kept: the Home event has no song and joins nothing
    assert music.fact_plays(log, catalog, plays_only=False).count() == exact.count() + 1
    lookup = music.fact_plays_lookup(log, catalog)
    assert lookup.count() == 6
    assert {r["song_id"] for r in lookup.where("user_id = '7'").collect()} == {"S0", None}
    hashed = music.fact_plays_hashed(log, catalog).collect()
    sec = [r for r in hashed if r["session_id"] == 1 and r["start_time"] == dt.datetime(2018, 11, 1)]
    assert len({r["songplay_id"] for r in sec}) == 1 and len(sec) == 7
    by_title = music.fact_plays_by_title(log, catalog)
    assert sorted(r["songplay_id"] for r in by_title.collect()) == list(range(1, by_title.count() + 1))


def test_session_lookups_keep_last_write(spark, music_data):
    log, _ = music_data
    later = log.unionByName(spark.createDataFrame(
        [log_row(song="New", artist="Band", length=1.000005, ts=NOV1 + 9, log_file="log_data/2018/11/2018-11-02-events.json")],
        PLAY_LOG_SCHEMA))
    hit = music.song_at_session_item(later, session_id=1, item_in_session=0).collect()
    assert [(r["song"], r["length"]) for r in hit] == [("New", decimal.Decimal("1.00001"))]
    assert rows(music.song_listeners(later, "Song")) == [(7, "Ann", "Lee"), (9, "Bo", "Lee")]


def test_consolidated_csv_round_trip(spark, music_data, out):
    log, _ = music_data
    tricky = log.unionByName(spark.createDataFrame(
        [log_row(artist='The "Quoted", Band', song="a,b", length=1.5),
         log_row(artist="  outer spaces ", song=" ", length=2.5)], PLAY_LOG_SCHEMA))
    written = music.consolidate_play_events(tricky, f"{out}/events")
    back = spark.read.csv(f"{out}/events", header=True, schema=music.CONSOLIDATED_SCHEMA, escape='"')
    assert len(os.listdir(f"{out}/events")) >= 1
    blank_as_null = written.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                                    if t == "string" else F.col(c) for c, t in written.dtypes])
    assert rows(back) == rows(blank_as_null)


def test_staging_turns_misfits_into_null(spark, music_data):
    log, _ = music_data
    odd = log.unionByName(spark.createDataFrame([log_row(userId=" 5"), log_row(userId="99999999999")],
                                                PLAY_LOG_SCHEMA))
    staged = music.staged_play_events(odd)
    assert [f.dataType.simpleString() for f in staged.schema.fields][-1] == "int"
    assert sorted((r["userId"] for r in staged.collect()), key=str) == [7, 7, 7, 7, 9, 9, None, None, None]


def test_clickstream_phases_range_against_rows(spark):
    # a song in the same millisecond as a Home visit tells the range frame from the row frame
    tied = spark.createDataFrame([
        log_row(page="Home", ts=20, itemInSession=1), log_row(page="NextSong", ts=20, itemInSession=2),
        log_row(page="NextSong", ts=30, itemInSession=3)], PLAY_LOG_SCHEMA)
    assert clickstream.songs_between_home_visits(tied).first()[0] == 1
    assert clickstream.songs_between_home_visits_rows(tied).first()[0] == 2
    log = spark.createDataFrame([
        log_row(page="NextSong", ts=10, itemInSession=0), log_row(page="Home", ts=20, itemInSession=1),
        log_row(page="Home", ts=20, itemInSession=2), log_row(page="NextSong", ts=30, itemInSession=3),
        log_row(page="NextSong", ts=40, itemInSession=4), log_row(page="Submit Downgrade", ts=40, itemInSession=5),
    ], PLAY_LOG_SCHEMA)
    assert clickstream.songs_between_home_visits(log).first()[0] == 1.5
    assert clickstream.songs_between_home_visits_rows(log).first()[0] == 1.5
    phases = {r["ts"]: r["phase"] for r in clickstream.downgrade_phases(log).collect()}
    assert phases == {10: 1, 20: 1, 30: 1, 40: 1}
    assert clickstream.songs_between_last_home_visits(log).first()[0] is None


def test_access_log_parsing(spark):
    # invented log lines, made up for the test
    lines = spark.createDataFrame([
        ('h1 - - [28/Feb/1998:19:12:13 -0500] "GET /a?x=1 HTTP/1.0" 200 -',),
        ('h2 - u [01/Mar/1998:00:00:00 -0500] "POST /b" 404 12 trailing',),
        ('broken line',), (None,),
    ], "value string")
    parsed = weblog.parse_access_log(lines).collect()
    assert parsed[0]["content_size"] == 0 and parsed[0]["endpoint"] == "/a?x=1"
    assert parsed[1]["protocol"] == "" and parsed[1]["response_code"] == 404
    assert [r["parsed"] for r in parsed] == [True, True, False, False]
    ts = weblog.access_log_timestamps(weblog.parse_access_log(lines)).collect()
    assert ts[0]["ts"] == dt.datetime(1998, 3, 1, 0, 12, 13)


LABEL_FILE = [
    "/* I94CIT & I94RES - countries */",
    "  value i94cntyl",
    "   582 =  'MEXICO'",
    "\t236 = 'No Country Code (236)'",
    "   101 = 'Cote D''Ivoire' ;",
    "/* I94PORT - ports */",
    "\t'ALC'\t=\t'ALCAN, AK            '",
    "   'XXX' = 'No PORT Code (XXX)'",
    "   'TWO' = 'A, B, C' ;",
    "/* I94MODE */ value i94model 1 = 'Air' ;",
    "/* I94ADDR */",
    "\t'AL'='ALABAMA'",
    "\t'99'='All Other Codes' ;",
    "/* I94VISA - kinds",
    "   1 = Business",
    "   3 = Student",
    "*/",
    "   MATFLAG = match flag",
    "run ;",
]


def test_code_tables_sections(spark):
    lines = spark.createDataFrame(list(enumerate(LABEL_FILE, start=1)), "line_no long, value string")
    codes = arrivals.code_tables(lines)
    got = rows(codes)
    assert ("country", "101", "Cote D''Ivoire") in got
    assert ("port", "ALC", "ALCAN, AK") in got
    assert ("visa", "MATFLAG", "match flag") in got
    assert not [r for r in got if r[0] == "mode"]  # the mode line starts with its marker
    ports = rows(arrivals.dim_ports(codes))
    assert ("TWO", "A, B, C", "A", "B") in ports and ("XXX", "INVALID", None, None) in ports
    assert ("236", "INVALID") in rows(arrivals.dim_countries(codes))


def test_clean_arrivals_codes_as_integer_text(spark):
    raw = spark.createDataFrame([(2016.0, 4.0, 582.0, 582.0, "AL", "ALC", 1.0, 3.0, "AA", "F1")] * 2
                                + [(2016.0, 4.0, None, 101.0, None, "ALC", None, 2.0, None, "B2")],
                                "i94yr double, i94mon double, i94cit double, i94res double, i94addr string, "
                                "i94port string, i94mode double, i94visa double, airline string, visatype string")
    got = rows(arrivals.clean_arrivals(raw))
    assert got == [(2016, 4, "582", "582", "AL", "ALC", "1", "3", "AA", "F1"),
                   (2016, 4, None, "101", None, "ALC", None, "2", None, "B2")]


def test_normal_forms_join_back(spark, out):
    # invented sales, made up for the test
    sales = spark.createDataFrame([
        (1, "Amy", "Sam", 2000, ["Rubber Soul", "Let it Be", "Let it Be"], 40, 1),
        (1, "Amy", "Sam", 2000, ["Rubber Soul", "Let it Be", "Let it Be"], 40, 1),
        (2, "Tom", "Bob", 2001, [], 19, 2), (3, "Max", None, 2002, None, None, 1),
    ], "transaction_id long, customer_name string, cashier_name string, year int, "
       "albums_purchased array<string>, amount_spent int, store_id int")
    first = shop.albums_first_normal_form(sales)
    assert first.count() == 6
    headers = shop.transactions_second_normal_form(sales, out)
    lines = spark.read.parquet(f"{out}/transaction_lines")
    assert sorted(r["album_id"] for r in lines.collect()) == [1, 2, 3]
    assert rows(lines.join(headers, "transaction_id").select(first.columns)) == rows(first.distinct())
    third = shop.cashier_third_normal_form(sales, out)
    cashiers = spark.read.parquet(f"{out}/cashiers")
    back = third.join(cashiers, "cashier_id", "left").select("transaction_id", "customer_name", "cashier_name", "year")
    assert rows(back) == rows(sales.select(shop.HEADER_COLUMNS).distinct())
    assert rows(shop.sales_by_cashier(sales)) == [("Bob", 19), ("Sam", 40), (None, None)]
    assert rows(shop.customer_spend(sales, "Nobody")) == [("Nobody", None)]


def test_trip_periods_replace_only_their_months(spark, out):
    start = dt.datetime(2018, 6, 1)
    trips = spark.createDataFrame([
        (1, start, start, 1, decimal.Decimal("60.00"), 2, "A", 3, "B", "S", "M", 1990, "trips/2018/6/trips.csv"),
        (2, start, start, 1, decimal.Decimal("30.00"), 3, "B", 2, "A", None, None, None, "trips/2018/7/trips.csv"),
        (3, start, start, 2, decimal.Decimal("10.00"), 2, "A old", 9, "Z", "S", "F", 0, "trips/2018/6/trips.csv"),
    ], "trip_id long, start_time timestamp_ntz, end_time timestamp_ntz, bikeid int, tripduration decimal(16,2), "
       "from_station_id int, from_station_name string, to_station_id int, to_station_name string, "
       "usertype string, gender string, birthyear int, source_file string")
    table = f"{out}/trips"
    bikes.trips_month_load(trips, 2018, 6, table)
    bikes.trips_month_load(trips, 2018, 6, table)
    bikes.trips_backfill(trips, "2018-07", "2018-07", table)
    stored = spark.read.parquet(table)
    assert sorted((r["trip_id"], r["month"]) for r in stored.collect()) == [(1, 6), (2, 7), (3, 6)]
    traffic = rows(bikes.station_traffic(trips))
    assert traffic == [(2, "A", 2, 1), (2, "A old", 2, 1), (3, "B", 1, 1)]


def test_trips_etl_from_csv(spark, out):
    os.makedirs(f"{out}/csv/trips")
    os.makedirs(f"{out}/csv/stations")
    with open(f"{out}/csv/trips/t.csv", "w") as fh:
        fh.write("trip_id,start_time,end_time,bikeid,tripduration,from_station_id,from_station_name,"
                 "to_station_id,to_station_name,usertype,gender,birthyear\n"
                 "1,2018-01-01 00:00:00,2018-01-01 00:10:00,5,600.00,1,One,2,Two,Subscriber,Male,1980\n"
                 "2,2018-01-01 00:00:00,2018-01-01 00:10:00,5,60.00,2,Two,1,One,,,\n")
    with open(f"{out}/csv/stations/s.csv", "w") as fh:
        fh.write("id,name,city,latitude,longitude,dpcapacity,online_date\n"
                 "1,One,Town,41.1,-87.6,15,2013-06-10 10:43:00\n")
    traffic = bikes.trips_etl(spark, f"{out}/csv/trips", f"{out}/csv/stations", f"{out}/db")
    assert rows(traffic) == [(1, "One", 1, 1), (2, "Two", 1, 1)]


def test_rental_star_agrees_with_normalised_form(spark, out):
    pay = spark.createDataFrame([
        (1, 10, 100, decimal.Decimal("2.50"), dt.datetime(2017, 2, 14, 9)),
        (1, 10, 100, decimal.Decimal("2.50"), dt.datetime(2017, 2, 14, 9)),
        (2, 11, 100, decimal.Decimal("1.00"), dt.datetime(2017, 3, 4)),
        (2, 11, 100, None, dt.datetime(2017, 3, 5)),
    ], "customer_id long, film_id long, store_id long, amount decimal(18,2), payment_date timestamp_ntz")
    t = {
        "payment": pay,
        "film": spark.createDataFrame([(10, "Film", "G", 90, 0.99, "en", None), (11, "Film", "R", 80, 0.99, None, None)],
                                      "film_id long, title string, rating string, length int, rental_rate double, "
                                      "language_id string, original_language_id string"),
        "language": spark.createDataFrame([("en", "English")], "language_id string, name string"),
        "customer": spark.createDataFrame([(1, "C1", "S", "c1"), (2, "C2", "S", "c2")],
                                          "customer_id long, name string, segment string, address_id string"),
        "address": spark.createDataFrame([("c1", "D", 1), ("c2", "D", 1), ("s100", "D", 1)],
                                         "address_id string, district string, city_id int"),
        "city": spark.createDataFrame([(1, "Town", 0)], "city_id int, city string, country_id int"),
        "country": spark.createDataFrame([(0, "Land")], "country_id int, country string"),
        "store": spark.createDataFrame([(100, 100, "s100")], "store_id long, manager_staff_id long, address_id string"),
        "staff": spark.createDataFrame([(100, "Boss")], "staff_id long, name string"),
    }
    star, report = rentals.rental_star_build(t, out)
    assert all(r["passed"] for r in report.collect())
    nf = rentals.revenue_3nf(t["payment"], t["film"], t["customer"], t["address"], t["city"])
    assert rows(rentals.revenue_star(star)) == rows(nf)
    assert rows(nf) == [("Film", 2, "Town", decimal.Decimal("5.00")), ("Film", 3, "Town", decimal.Decimal("1.00"))]
    date_row = star["dim_date"].where("date_key = 20170214").first()
    assert (date_row["week"], date_row["is_weekend"]) == (7, False)
    assert rows(rentals.dim_movie(t["film"], t["language"]).select("movie_key", "language")) == [
        (10, "English"), (11, None)]
    keys = sorted(r["sales_key"] for r in star["fact_sales"].collect())
    assert keys == [1, 2, 3, 4]


def test_stream_load_restarts_without_loss_or_repeat(spark, out, music_data):
    from starforge.streaming.file_loads import load_new_files, read_stream_table

    log, catalog = music_data
    src = f"{out}/log_data"
    days = sorted({r["log_file"] for r in log.select("log_file").distinct().collect()})
    log.where(F.col("log_file") == days[0]).write.json(f"{src}/day0")
    load_new_files(spark, src, PLAY_LOG_SCHEMA, catalog, f"{out}/plays", f"{out}/ck", max_files_per_trigger=1)
    first = read_stream_table(spark, f"{out}/plays").count()
    for i, day in enumerate(days[1:], start=1):
        log.where(F.col("log_file") == day).write.json(f"{src}/day{i}")
    load_new_files(spark, src, PLAY_LOG_SCHEMA, catalog, f"{out}/plays", f"{out}/ck", max_files_per_trigger=1)
    load_new_files(spark, src, PLAY_LOG_SCHEMA, catalog, f"{out}/plays", f"{out}/ck")
    final = read_stream_table(spark, f"{out}/plays")
    batch = music.fact_plays(log, catalog).drop("songplay_id")
    assert first < final.count()
    assert rows(final.drop("log_file")) == rows(batch.select(final.drop("log_file").columns))


def test_stream_batches_read_the_catalog_songs_as_stored(spark, music_data):
    from starforge.streaming.file_loads import catalog_songs, songplays_from_events

    log, catalog = music_data
    songs = catalog_songs(catalog)
    plan = songplays_from_events(log, songs)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Distinct" not in plan
    assert songs.count() == songs.distinct().count()


def test_loads_are_rerunnable(spark, music_data, out):
    log, catalog = music_data
    first = music.music_warehouse_etl(log, catalog, f"{out}/wh1")
    again = music.music_warehouse_etl(log, catalog, f"{out}/wh2",
                                      previous={k: first[k] for k in ("users", "songs", "artists", "time")})
    for name in ("users", "songs", "artists", "time"):
        assert again[name].count() == first[name].count(), name
    assert sorted(r["songplay_id"] for r in again["songplays"].collect()) == list(
        range(1, again["songplays"].count() + 1))

    lake = f"{out}/lake"
    once = rows(music.music_lake_etl(log, catalog, lake).drop("songplay_id"))
    twice = rows(music.music_lake_etl(log, catalog, lake).drop("songplay_id"))
    assert once == twice

    day = "2018-11-01"
    sched = f"{out}/sched"
    one = rows(music.music_scheduled_load(log, catalog, day, sched))
    two = rows(music.music_scheduled_load(log, catalog, day, sched))
    assert one == two and len(one) == 9  # the late Sunday play belongs to its file's day


def test_quality_report_flags_orphans(spark, music_data, out):
    log, catalog = music_data
    music.music_lake_etl(log, catalog, f"{out}/lake")
    star = music.read_lake_star(spark, f"{out}/lake")
    report = {(r["check"], r["table_name"], r["column_name"]): (r["observed"], r["passed"])
              for r in music.music_quality_report(star).collect()}
    # the blank user's play has a user id ('') that the users table leaves out
    assert report[("foreign_key", "songplays", "user_id")] == (1, False)
    assert report[("has_rows", "songs", "")][1] is True
    assert report[("unique", "time", "start_time")] == (0, True)


def test_access_log_single_pass_equals_field_by_field(spark):
    # invented log lines, made up for the test: odd whitespace inside the date
    lines = spark.createDataFrame([
        ('h1 - - [28/Feb/1998:19:12:13\t-0500] "GET /a HTTP/1.0" 200 5',),
        ('h2 - - [28/Feb/1998:19:12:13\n-0500] "GET /b" 301 - and more\nlines',),
        ('h3 - - [28/Feb/1998:19:12:13 +0100] "GET /c  " 200 12x',),
        ('h4 a b [x] "GET /d HTTP/1.0" 200 1',),
    ], "value string")
    got = [tuple(r) for r in weblog.parse_access_log(lines).collect()]
    v = F.col("value")
    ok = v.rlike(weblog.ACCESS_LOG_PATTERN)
    want_cols = [F.when(ok, F.regexp_extract(v, weblog.ACCESS_LOG_PATTERN, i)) for i in range(1, 8)]
    want = [tuple(r) for r in lines.select(*want_cols).collect()]
    assert [g[:7] for g in got] == want
    assert [g[7:] for g in got] == [(200, 5, True), (301, 0, True), (200, None, True), (None, None, False)]


def test_lake_layout_does_not_change_rows(spark, music_data, out):
    log, catalog = music_data
    music.music_lake_etl(log, catalog, f"{out}/fine")
    music.music_lake_etl(log, catalog, f"{out}/coarse", layout={"songs": ["year"], "songplays": []})
    fine, coarse = music.read_lake_star(spark, f"{out}/fine"), music.read_lake_star(spark, f"{out}/coarse")
    assert rows(fine["songs"]) == rows(coarse["songs"])
    assert rows(fine["songplays"].drop("songplay_id")) == rows(coarse["songplays"].drop("songplay_id"))
