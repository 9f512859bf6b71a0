"""Raw files into staging tables, and song recommendations, against plain Python."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict
from itertools import combinations

from starforge.plans.recommendations import song_recommendations
from starforge.plans.staging import stage_raw_files

TRIP_COLUMNS = ("trip_id,start_time,end_time,bikeid,tripduration,from_station_id,from_station_name,"
                "to_station_id,to_station_name,usertype,gender,birthyear")


def _file(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_raw_files_are_loaded_whole_and_reported_by_file(spark, out):
    users = ["39", "+7", "", None, "12x", " 5", "5\n", "2147483648"]        # made up: few of them are whole numbers
    events = [{"userId": u, "song": ' a "b", c\n ', "ts": 1541106106796, "length": 269.5} for u in users]
    _file(f"{out}/events/2018/11/one day+.json", "\n".join(map(json.dumps, events)))
    _file(f"{out}/events/two.json", json.dumps({"userId": "8"}))
    name = ' Dock "A",\r\n north '
    row = f'1,2018-06-01 10:00:00.123456,2018-06-01 10:05:00,7,300.00,2,"{name.replace(chr(34), chr(34) * 2)}",3,B,,,1990'
    _file(f"{out}/trips/2018/6/trips.csv", f"{TRIP_COLUMNS}\n{row}\n{row}\n")
    for _ in range(2):
        report = stage_raw_files(spark, f"{out}/events", f"{out}/trips", f"{out}/tables")
        assert {tuple(r) for r in report.collect()} == {
            ("staging_events", "2018/11/one day+.json", 8, 5), ("staging_events", "two.json", 1, 0),
            ("staging_trips", "2018/6/trips.csv", 2, 0)}
        staged = spark.read.parquet(f"{out}/tables/staging_events").collect()
        assert sorted(r.userId for r in staged if r.userId is not None) == [7, 8, 39]
        assert Counter(r.song for r in staged) == {' a "b", c\n ': 8, None: 1}
        trips = spark.read.parquet(f"{out}/tables/staging_trips").collect()
        assert [(r.from_station_name, r.start_time.microsecond) for r in trips] == [(name, 123456)] * 2


def test_recommendations_follow_songs_of_shared_sessions(spark, out):
    rows = [(str(u), s, f"artist {(u * s + i) % 3}", f"song {(u * 5 + s * i * i) % 11}", "NextSong")
            for u in range(1, 7) for s in range(4) for i in range(5)]
    rows += [*rows[:9], ("", 1, "artist 0", "song 1", "NextSong"), ("1", 1, None, "x", "NextSong"),
             ("1", 1, "artist 0", "not played", "Home"), ("9", None, "artist 1", "song 1", "NextSong")]
    log = spark.createDataFrame(rows, "userId string, sessionId int, artist string, song string, page string")
    sessions, played = defaultdict(set), defaultdict(set)
    for user, session, artist, song, page in rows:
        if user and artist and page == "NextSong":
            sessions[user, session].add((artist, song))
            played[user].add((artist, song))
    strength = Counter(pair for titles in sessions.values() for a, b in combinations(titles, 2) for pair in ((a, b), (b, a)))
    near = defaultdict(list)
    for (a, b), n in sorted(strength.items(), key=lambda x: (-x[1], x[0][1])):
        near[a] = [*near[a], (b, n)][:4]
    expected = set()
    for user, own in played.items():
        score = Counter()
        for title in own:
            score.update(dict(near[title]))
        best = sorted((t for t in score if t not in own), key=lambda t: (-score[t], t))[:3]
        expected |= {(user, i + 1, *t, score[t]) for i, t in enumerate(best)}
    assert expected and {tuple(r) for r in song_recommendations(log, out, k=3, neighbours=4).collect()} == expected
