"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, as they were
written, and returns those that it keeps; the last one returns the pieces of the
packed sequences. ``STAGES`` lists them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import contamination, exact_copies, language, near_copies, packing
from starforge.llm.blocks import settle
from starforge.session import discard, read_table, work_path


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, the id replaced by a hash of both: rows may share an id or have none.

    Equal texts are gone when this is used, so every row has a key of its own.
    """
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys are in ``dropped``."""
    keys = dropped.select(F.col("doc_id").alias("_key")).distinct()
    return docs.join(keys, F.xxhash64(docs.doc_id, docs.text) == F.col("_key"), "left_anti")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and texts unlike every language that ``lang`` names."""
    model = language.fit_languages(docs)
    found = language.identify_languages(docs.select("text", F.struct("*").alias("row")), model, with_text=False)
    return found.where(~F.col("rejected")).select("row.*")


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all texts that are equal without white space.

    An id names its row, so the texts are needed again only where rows share an
    id or have none; those rows are told apart by the digest of their text.
    """
    found = settle(exact_copies.exact_copies(docs))
    ids = found.groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("rows"), F.bool_and("kept").alias("kept"))
    shared = (F.col("rows") > 1) | F.col("_id").isNull()
    marked = settle(ids.select("_id", "kept", shared.alias("_shared")).where("_shared or not kept"))
    own = docs.join(marked.select("_id"), docs.doc_id.eqNullSafe(F.col("_id")), "left_anti")
    if marked.where("_shared").isEmpty():
        return own

    bare = F.translate(F.coalesce("text", F.lit("")), exact_copies.IGNORED.decode(), "")
    others = (docs.join(marked.where("_shared").select("_id"), docs.doc_id.eqNullSafe(F.col("_id")), "left_semi")
              .select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.sha2(bare, 256).alias("digest")))
    kept = found.where("kept").select("doc_id", "text_sha256")
    one = (others.join(kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("text_sha256")), "left_semi")
           .groupBy("id", "digest").agg(F.max_by("row", F.coalesce(F.length("row.text"), F.lit(0))).alias("row")))
    return own.union(one.select("row.*"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return _without(docs, near_copies.near_copies(_keyed(docs)).where("doc_id != class_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = contamination.find_contamination(_keyed(docs), read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences, a row per piece of a document."""
    return packing.pack_documents(docs, packing.read_vocabulary())


STAGES = [
    ("known languages", known_languages),
    ("one of equal texts", one_of_equal_texts),
    ("one of near copies", one_of_near_copies),
    ("without benchmark passages", without_benchmark),
    ("packed sequences", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to the written result of the one before."""
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            discard(spark, before)
        before = path
    return docs
