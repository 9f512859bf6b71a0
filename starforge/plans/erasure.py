"""Erasure of listeners from stored tables that others go on reading."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import discard, work_path
from starforge.sources.sinks import replace_table_as


class ListenerTables:
    """Tables about listeners, stored under ``namespace``, each with its column of user ids."""

    def __init__(self, spark: SparkSession, namespace: str, user_columns: Mapping[str, str]):
        self.spark, self.namespace, self.user_columns = spark, namespace, dict(user_columns)
        self.folders = {table: work_path(spark, table) for table in user_columns}
        self._stored: dict[str, str] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")

    def name(self, table: str) -> str:
        return f"`{self.namespace}`.`{table}`"

    def store(self, table: str, rows: DataFrame) -> None:
        """Replace the rows of ``table``; readers see the old ones until the new ones are complete.

        The files of the old rows are removed then, as far as this object wrote them.
        """
        before = self._stored.get(table)
        self._stored[table] = replace_table_as(rows, self.name(table), self.folders[table])
        if before:
            discard(self.spark, before)

    def erase(self, user_ids: Sequence[str]) -> DataFrame:
        """Take out all rows whose user id equals one of ``user_ids``, and report each table.

        Ids compare exactly; a row without an id stays. Tables without such rows are
        not written again.
        """
        report = []
        for table, column in self.user_columns.items():
            rows = self.spark.table(self.name(table))
            listed = F.coalesce(F.col(column).isin(list(user_ids)), F.lit(False))
            before, erased = rows.agg(F.count(F.lit(1)), F.count_if(listed)).first()
            if erased:
                self.store(table, rows.where(~listed))
            report.append((table, before, erased, self.spark.table(self.name(table)).count()))
        return self.spark.createDataFrame(
            report, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")
