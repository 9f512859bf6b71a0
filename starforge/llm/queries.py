"""The corpus jobs over a folder of tables: each takes ``(spark, base)``.

``documents``, ``pages``, ``benchmark`` and ``labels`` are read as
``{base}/{table}.parquet``; every job works on all their rows and whole texts.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (contamination, exact_copies, language, language_model, line_quality, near_copies,
                           packing, page_text, repeated_passages, search, simhash, web_archives)
from starforge.llm.blocks import unlearned
from starforge.session import read_table, work_path


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, base, "documents")
    model = language.fit_languages(docs.where(~unlearned()))
    found = language.identify_languages(docs.select("doc_id", "text"), model, with_text=False)
    return found.select("doc_id", unlearned().alias("held_out"), "lang_pred", "score", "rejected")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens, a row per piece."""
    return packing.pack_documents(read_table(spark, base, "documents"), packing.read_vocabulary())


def exact_document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy that stays for it; white space does not count."""
    return exact_copies.exact_copies(read_table(spark, base, "documents"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in a passage of ten words of a benchmark item."""
    found = contamination.find_contamination(read_table(spark, base, "documents"),
                                             read_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def near_document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its class of near copies and the number of documents it is linked to."""
    return near_copies.near_copies(read_table(spark, base, "documents"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that an earlier document has already."""
    return repeated_passages.remove_repeated_passages(read_table(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """All pages written as WARC bundles to the shared folder, then read back from there."""
    index = web_archives.write_archives(read_table(spark, base, "pages"), work_path(spark, "web-archives"),
                                        datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return web_archives.read_archives(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page, without its site's template."""
    return page_text.extract_text(read_table(spark, base, "pages"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = line_quality.fit_quality(docs, read_table(spark, base, "labels").where(~unlearned()))
    return line_quality.score_quality(docs, model).select(
        "doc_id", unlearned().alias("held_out"), "score", "predicted", "bad_lines", "lines")


def document_perplexity(spark: SparkSession, base: str) -> DataFrame:
    """The probability of every document under a language model of four fifths of them."""
    docs = read_table(spark, base, "documents").withColumn("held_out", unlearned(remainder=1))
    return language_model.score_texts(docs)


def documents_by_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the component of similar ones."""
    return simhash.similar_fingerprints(read_table(spark, base, "documents"))


def documents_for_items(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.rank_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
