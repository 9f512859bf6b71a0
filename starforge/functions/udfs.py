"""Entry points for callers who bring their own Python function.

The jobs of this package use built-in expressions only; these helpers are the
slow path for logic that Spark cannot express.  Scalar functions run with
Arrow batches (``useArrow=True``), and row maps run per batch through
``mapInPandas`` rather than one Python call per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def udf_scalar(fn: Callable, return_type: T.DataType | str = T.StringType()) -> Callable[..., Column]:
    """A Python function of one or more columns as a column expression
    (text result unless typed), evaluated over Arrow batches."""
    return F.udf(fn, return_type, useArrow=True)


def udf_map(fn: Callable[..., dict]) -> Callable[..., Column]:
    """A Python function returning a text-to-text map."""
    return F.udf(fn, T.MapType(T.StringType(), T.StringType()), useArrow=True)


def udf_sql(spark: SparkSession, name: str, fn: Callable,
            return_type: T.DataType | str = T.StringType()) -> Callable:
    """Register ``fn`` so that SQL can call it as ``name(...)``."""
    return spark.udf.register(name, F.udf(fn, return_type, useArrow=True))


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to each batch of rows (a pandas frame in, a frame out);
    stays lazy like ``map`` / ``flatMap``, one batch at a time per task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)
