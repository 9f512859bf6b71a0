"""The song catalog stored by key, for requests that name a year, an artist or a song."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.loads import first_per_key

#: From the widest part of the key to the narrowest; a request may leave out the later ones.
CATALOG_KEY = ["year", "artist_name", "title"]
_SCHEMA = "request int, year int, artist_name string, title string"

Request = tuple[int, str | None, str | None]


def store_catalog_by_key(catalog: DataFrame, path: str) -> DataFrame:
    """Store one record per year, artist and title: the one with the highest ``song_id``, then duration.

    The files follow each other in the order of the key, so a year lies in few of
    them and the ranges of values in their footers rule out the rest. Bloom filters
    do the same for an artist or title, whose ranges often overlap. (Parquet leaves the
    filter out where a column has few values: then its dictionary serves as one.)
    """
    keyed = first_per_key(catalog.select(*CATALOG_KEY, "song_id", "duration"), CATALOG_KEY,
                          ["song_id", "duration"], last=True)
    writer = keyed.repartitionByRange(*CATALOG_KEY).sortWithinPartitions(*CATALOG_KEY).write.mode("overwrite")
    for column in CATALOG_KEY[1:]:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)
    return catalog.sparkSession.read.parquet(path)


def newest_requests(stored: DataFrame) -> list[Request]:
    """The latest year; with its first artist; and with that artist's first title of the year."""
    order = [F.col("year").desc_nulls_last(), *(F.col(c).asc_nulls_last() for c in CATALOG_KEY[1:])]
    first = stored.orderBy(*order).first()
    if first is None:
        return []
    return [(first.year, None, None), (first.year, first.artist_name, None), (first.year, first.artist_name, first.title)]


def look_up(stored: DataFrame, requests: Sequence[Request]) -> DataFrame:
    """The stored records that equal each request in the parts it gives, in order.

    ``request`` is the place in the list, from 1. Requests that give the same parts
    are answered by one scan; their values are filters of the scan itself.
    """
    spark: SparkSession = stored.sparkSession
    numbered = [(i, *request) for i, request in enumerate(requests, 1)]
    answers = [spark.createDataFrame([], _SCHEMA).join(stored, CATALOG_KEY)]
    for given in range(1, len(CATALOG_KEY) + 1):
        asked = [r for r in numbered if sum(part is not None for part in r[1:]) == given]
        if any(part is None for r in asked for part in r[1:given + 1]):
            raise ValueError("a request may leave out the title, or the artist and the title")
        if asked:
            key, hits = CATALOG_KEY[:given], stored
            for i, column in enumerate(key, 1):
                hits = hits.where(F.col(column).isin(sorted({r[i] for r in asked})))
            wanted = spark.createDataFrame(asked, _SCHEMA).select("request", *key)
            answers.append(hits.join(F.broadcast(wanted), key))
    columns = ["request", *CATALOG_KEY, "song_id", "duration"]
    found = reduce(DataFrame.union, [a.select(*columns) for a in answers])
    return found.orderBy("request", *CATALOG_KEY[1:])
