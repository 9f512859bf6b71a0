"""A keyed table in hash buckets, where a merge rewrites only buckets that receive keys.

Plain Parquet files cannot be changed in place. The rows are therefore dealt to a
fixed number of buckets by a hash of their key, each bucket in a folder of its own.
A merge reads and rewrites the buckets that its batch has keys for. It ends with a
small list of every bucket's current folder; readers follow the latest complete
list, so they see all of a merge or nothing of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.loads import first_per_key
from starforge.session import checkpoint_root

_BUCKET = "_bucket"


class BucketedTable:
    """One row per ``key``, the last in ``order``, below ``folder``.

    ``order`` names columns of the table itself, so batches may arrive in any order
    and again. ``buckets`` sets how much a merge rewrites at least; it is fixed for
    the life of the table and should keep a bucket small enough for one task.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType | str, key: Sequence[str],
                 order: Sequence[str], buckets: int = 64):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets
        self.schema = spark.createDataFrame([], schema).schema
        self.key, self.order = list(key), list(order)

    def _version(self) -> int:
        """The number of the latest complete list of buckets, 0 before the first merge."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/lists")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(path):
            return 0
        done = files.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(path, "*/_SUCCESS"))
        return max((int(f.getPath().getParent().getName()) for f in done), default=0)

    def current(self) -> dict[int, str]:
        """The folder of each bucket that has rows."""
        version = self._version()
        if not version:
            return {}
        return {r.bucket: r.path for r in self.spark.read.parquet(f"{self.folder}/lists/{version}").collect()}

    def _rows(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """All rows as the last complete merge left them."""
        return self._rows(list(self.current().values()))

    def merge(self, batch: DataFrame) -> list[int]:
        """Merge ``batch`` and return the buckets that were rewritten.

        Rows with a NULL in the key are left out, as a keyed table rejects them.
        """
        names = self.schema.fieldNames()
        checkpoint_root(self.spark)
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int").alias(_BUCKET)
        last = first_per_key(batch.select(*names).dropna(subset=self.key), self.key, self.order, last=True)
        last = last.select(*names, bucket).checkpoint()
        rewritten = sorted(r[0] for r in last.select(_BUCKET).distinct().collect())
        if not rewritten:
            return []
        version, held = self._version() + 1, self.current()
        before = self._rows([held[b] for b in rewritten if b in held]).select(*names, bucket)
        merged = first_per_key(before.union(last), [_BUCKET, *self.key], self.order, last=True)
        path = f"{self.folder}/rows/{version}"
        merged.repartition(len(rewritten), _BUCKET).write.mode("overwrite").partitionBy(_BUCKET).parquet(path)
        entries = held | {b: f"{path}/{_BUCKET}={b}" for b in rewritten}
        (self.spark.createDataFrame(sorted(entries.items()), "bucket int, path string").coalesce(1)
         .write.parquet(f"{self.folder}/lists/{version}"))
        return rewritten
