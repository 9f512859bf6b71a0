"""Readers for JSON, CSV, text, Parquet and SAS files.

Pipelines declare their schemas: inference costs a pass over the data and
silently changes types when a file's content changes.  Staging readers take
every field as text under its exact name and convert with ``try_cast``, so a
value that does not fit its declared type becomes NULL instead of failing the
load (or, worse, being read as NULL by a case-insensitive name match).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions import strict_int


#: JSON files, plain or compressed.
JSON_FILES = "*.json{,.gz,.bz2}"


def scan_json_tree(spark: SparkSession, root: str, schema: T.StructType | str,
                   with_file: str | None = None) -> DataFrame:
    """Every ``*.json`` file below ``root``, compressed or not, however deeply nested.

    A flat read of a nested tree with a declared schema returns no rows, so the
    reader walks the tree recursively.  ``with_file`` names a column that
    receives the path of the file each record came from.
    """
    df = (spark.read.schema(schema)
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", JSON_FILES)
          .json(root))
    if with_file:
        df = df.withColumn(with_file, F.col("_metadata.file_path"))
    return df


def _as_schema(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T._parse_datatype_string(schema)


def coerce_to_schema(raw: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Convert text columns to the declared types; misfits become NULL.

    Integer columns accept only whole-number text (no padding); other types use
    ``try_cast``.  Missing columns come out as typed NULLs.
    """
    target = _as_schema(schema)
    present = set(raw.columns)
    cols = []
    for field in target.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(f"`{field.name}`")
        dt = field.dataType
        if isinstance(dt, T.StringType):
            value = src.cast("string")
        elif isinstance(dt, (T.IntegerType, T.ShortType, T.ByteType)):
            value = strict_int(src).cast(dt)
        elif isinstance(dt, T.LongType):
            text = src.cast("string")
            value = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
        else:
            value = src.cast("string").try_cast(dt)
        cols.append(value.alias(field.name))
    return raw.select(cols)


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def stage_json(spark: SparkSession, path: str, schema: T.StructType | str,
               recursive: bool = True) -> DataFrame:
    """JSON records mapped to ``schema`` by exact field name, misfits as NULL.

    Every field is read as text first (a declared numeric type would silently
    drop ``"39"``), names are matched case-sensitively, then converted.
    """
    target = _as_schema(schema)
    reader = spark.read.schema(_text_schema(target)).option("primitivesAsString", "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", JSON_FILES)
    return coerce_to_schema(reader.json(path), target)


def _file_below(root: str) -> Column:
    """Path of a record's file, relative to the folder ``root``."""
    inner = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.instr(path, inner) + len(inner))


def _with_text(schema: T.StructType, name: str | None) -> T.StructType:
    return T.StructType([*schema.fields, *([T.StructField(name, T.StringType())] if name else [])])


def stage_json_paths(spark: SparkSession, path: str, schema: T.StructType | str,
                     json_paths: Sequence[str], with_file: str | None = None) -> DataFrame:
    """JSON records where the n-th JSON path fills the n-th column of ``schema``.

    Reads every file below ``path``, one record per line, and parses each line
    once.  ``with_file`` names a column that receives the file, relative to
    ``path``.
    """
    target = _as_schema(schema)
    if len(json_paths) != len(target.fields):
        raise ValueError("one JSON path per column is required")
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    files = [_file_below(path).alias(with_file)] if with_file else []
    parsed = lines.select(F.try_parse_json("value").alias("_record"), *files)
    raw = parsed.select(*[F.try_variant_get("_record", p, "string").alias(f.name)
                          for p, f in zip(json_paths, target.fields)], *([with_file] if with_file else []))
    return coerce_to_schema(raw, _with_text(target, with_file))


def stage_csv(spark: SparkSession, path: str, schema: T.StructType | str, delimiter: str = ",",
              ignore_headers: int = 1, multi_line: bool = False, with_file: str | None = None) -> DataFrame:
    """Delimited files below ``path`` with ``ignore_headers`` leading lines skipped per file.

    Quotes inside quoted values are doubled.  ``multi_line`` allows line breaks
    in quoted values; a file is then read by one task.  ``with_file`` names a
    column that receives the file, relative to ``path``.  One header line is the
    reader's own ``header`` option.  More lines are dropped per file by line
    position before parsing with ``from_csv``.
    """
    target = _as_schema(schema)
    files = [_file_below(path).alias(with_file)] if with_file else []
    if ignore_headers <= 1:
        raw = (spark.read.option("recursiveFileLookup", "true")
               .csv(path, schema=_text_schema(target), sep=delimiter, header=ignore_headers == 1,
                    enforceSchema=True, escape='"', multiLine=multi_line))
        return coerce_to_schema(raw.select("*", *files), _with_text(target, with_file))
    if multi_line:
        raise ValueError("line breaks in values need files with at most one header line")
    whole = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line"), *files)
    kept = lines.where((F.col("pos") >= ignore_headers) & (F.col("line") != ""))
    ddl = ", ".join(f"`{f.name}` string" for f in target.fields)
    parsed = kept.select(F.from_csv("line", ddl, {"sep": delimiter, "escape": '"'}).alias("r"),
                         *([with_file] if with_file else []))
    return coerce_to_schema(parsed.select("r.*", *([with_file] if with_file else [])), _with_text(target, with_file))


def ingest_sas(spark: SparkSession, path: str, schema: T.StructType | str,
               chunk_rows: int = 100_000, sas_format: str | None = None) -> DataFrame:
    """SAS data files (XPORT or SAS7BDAT) as one table, parallel by file.

    Files are listed with the ``binaryFile`` source and decoded in the task that
    reads them by ``pandas.read_sas`` in chunks of
    ``chunk_rows`` rows, so no file ever passes through the driver.  Columns
    are matched to ``schema`` by name, case-insensitively, as SAS stores
    upper-case names.  SAS has no NULL text: a missing value is blanks, so
    trailing blanks are removed and empty text becomes NULL.  A file is
    limited to 2 GB by the ``binaryFile`` source.  The task function carries
    everything it needs, so executors only need pandas and pyspark.
    """
    target = _as_schema(schema)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    names = [f.name for f in target.fields]
    kinds = {f.name: ("text" if isinstance(f.dataType, T.StringType)
                      else "float" if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else "int")
             for f in target.fields}

    def decode(batches: Iterable):
        import io

        import pandas as pd

        def text(v):
            if v is None or (isinstance(v, float) and pd.isna(v)):
                return None
            v = v.decode("latin-1") if isinstance(v, bytes) else str(v)
            v = v.rstrip(" ")
            return v or None

        for batch in batches:
            for content, file_path in zip(batch["content"], batch["path"]):
                fmt = sas_format
                if fmt is None:
                    fmt = "xport" if str(file_path).lower().endswith((".xpt", ".xport")) else "sas7bdat"
                reader = pd.read_sas(io.BytesIO(content), format=fmt, chunksize=chunk_rows,
                                     encoding="latin-1")
                for chunk in reader:
                    chunk.columns = [str(c).lower() for c in chunk.columns]
                    out = {}
                    for n in names:
                        col = chunk[n.lower()] if n.lower() in chunk.columns else pd.Series([None] * len(chunk))
                        if kinds[n] == "text":
                            out[n] = col.map(text).astype(object)
                        elif kinds[n] == "float":
                            out[n] = pd.to_numeric(col, errors="coerce").astype("float64")
                        else:
                            out[n] = pd.to_numeric(col, errors="coerce").astype("Int64")
                    yield pd.DataFrame(out)
                reader.close()

    return files.mapInPandas(decode, target)
