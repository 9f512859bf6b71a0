"""Fields and types of raw files that come without a schema, found from their values."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^[+-]?(NaN|Infinity)\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"

#: Types from the narrowest to the widest, with the test that a value must pass.
_TYPES = {
    "bigint": lambda v: v.rlike(r"^-?[0-9]+\z") & v.try_cast("bigint").isNotNull(),
    "double": lambda v: v.rlike(_NUMBER),
    "timestamp": lambda v: v.rlike(_TIME) & v.try_cast("timestamp").isNotNull(),
}


def _leaves(schema: T.StructType, path: tuple[str, ...] = ()) -> Iterator[tuple[str, Column]]:
    """The fields that hold values, named with dots, as text. An array counts as one value."""
    for field in schema.fields:
        here = (*path, field.name)
        if isinstance(field.dataType, T.StructType):
            yield from _leaves(field.dataType, here)
        else:
            column = F.col(".".join(f"`{name}`" for name in here))
            yield ".".join(here), column.cast("string") if isinstance(field.dataType, T.StringType) else F.to_json(column)


def _types_by_file(rows: DataFrame) -> DataFrame:
    """``file``, ``field`` and ``type`` for each field with a value in the file."""
    leaves = list(_leaves(rows.schema))
    if not leaves:
        return rows.sparkSession.createDataFrame([], "file string, field string, type string")
    values = rows.select(F.col("_metadata.file_path").alias("file"),
                         *[F.nullif(value, F.lit("")).alias(f"v{i}") for i, (_, value) in enumerate(leaves)])
    facts = []
    for i in range(len(leaves)):
        value = F.col(f"v{i}")
        fits = [F.bool_and(F.when(value.isNotNull(), test(value))).alias(name) for name, test in _TYPES.items()]
        facts.append(F.struct(*fits).alias(f"v{i}"))
    found = values.groupBy("file").agg(*facts)
    named = F.explode(F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"v{i}").alias("fits"))
                                for i, (name, _) in enumerate(leaves)]))
    narrowest = reduce(lambda wider, name: F.when(F.col(f"fits.{name}"), name).otherwise(wider),
                       reversed(_TYPES), F.lit("string"))
    # Of a field without a value every test is NULL.
    return (found.select("file", named.alias("f")).select("file", "f.*")
            .where("fits.bigint is not null").select("file", "field", narrowest.alias("type")))


def json_field_types(spark: SparkSession, path: str) -> DataFrame:
    """The type of each field in each file of JSON records below ``path``."""
    rows = spark.read.option("recursiveFileLookup", "true").option("primitivesAsString", "true").json(path)
    return _types_by_file(rows)


def csv_field_types(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """The type of each field in each delimited file below ``path``, named by its header line.

    Files may have different headers, so those with the same one are read together.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    headers = (lines.select(F.col("_metadata.file_path").alias("file"), "value", place.alias("place"))
               .groupBy("file").agg(F.min_by("value", "place").alias("header"))
               .groupBy("header").agg(F.collect_list("file").alias("files")).collect())
    found = [spark.createDataFrame([], "file string, field string, type string")]
    for row in headers:
        paths = [spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(file)).toString() for file in row.files]
        found.append(_types_by_file(spark.read.csv(paths, header=True, sep=delimiter, escape='"', multiLine=True)))
    return reduce(DataFrame.union, found)


def raw_field_types(types: dict[str, DataFrame], out: str) -> DataFrame:
    """How many files of each source give a field which type.

    ``types`` has the types by file of each source. They are stored as
    ``{out}/types_by_file``; ``{out}/changes`` lists the files behind each type of
    the fields that have more than one.
    """
    spark = next(iter(types.values())).sparkSession
    by_file = reduce(DataFrame.union, [found.select(F.lit(source).alias("source"), "field", "type", "file")
                                       for source, found in types.items()])
    by_file.write.mode("overwrite").parquet(f"{out}/types_by_file")
    by_file = spark.read.parquet(f"{out}/types_by_file")
    key = ["source", "field"]
    changing = by_file.groupBy(*key).agg(F.count_distinct("type").alias("n")).where("n > 1").select(*key)
    by_file.join(changing, key).write.mode("overwrite").parquet(f"{out}/changes")
    return by_file.groupBy(*key, "type").agg(F.count(F.lit(1)).alias("n_files"))
