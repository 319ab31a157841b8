"""Keyed Parquet tables updated by partition, with a run log for safe restarts.

An upsert stages the merged contents of the touched partitions, then replaces
just those partitions with a dynamic partition overwrite, then records the
run.  A job that stops part-way re-runs from the staged data, so a replay gives
the same table.  Only the touched partitions are rewritten, never the table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from luxgrid.operators.tables import last_by, upsert
from luxgrid.session import materialize, unsorted_writes


def run_id(index: int, when) -> str:
    """A path-safe id for the ``index``-th scheduled run at ``when``."""
    return f"r{index:05d}_{when.strftime('%Y%m%dT%H%M%S')}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``; only a path that does not exist counts as an empty table."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _record_run(spark: SparkSession, path: str, run_id: str) -> None:
    spark.range(0, 1, 1, 1).select(F.lit(run_id).alias("run")).write.mode("overwrite").parquet(os.path.join(path, "_runs", run_id))


class KeyedTable:
    """A table of unique ``keys``, partitioned by ``partition`` (a column expression)."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], partition: Column, part_type: str = "date"):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.partition = partition
        self.part_type = part_type

    @property
    def data_path(self) -> str:
        return os.path.join(self.path, "data")

    def _full_schema(self) -> StructType:
        s = StructType(list(self.schema.fields))
        return s.add("_part", self.part_type, True)

    def read(self) -> DataFrame:
        df = read_or_empty(self.spark, self.data_path, self._full_schema())
        return df.select(*self.schema.fieldNames())

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """The partitions that ``rows``, which hold the partition's columns, belong to; others are not scanned.

        Their values go through the driver, as the list of the table's partitions does anyway.
        """
        return self._partitions(rows.select(self._part())).select(*self.schema.fieldNames())

    def read_from(self, start) -> DataFrame:
        """The partitions from ``start`` on; earlier ones are not scanned."""
        table = read_or_empty(self.spark, self.data_path, self._full_schema())
        return table.where(F.col("_part") >= F.lit(start)).select(*self.schema.fieldNames())

    def _part(self) -> Column:
        return self.partition.cast(self.part_type).alias("_part")

    def _partitions(self, wanted: DataFrame) -> DataFrame:
        values = [r[0] for r in wanted.distinct().collect()]
        chosen = F.col("_part").isin([v for v in values if v is not None])
        if None in values:
            chosen = chosen | F.col("_part").isNull()
        return read_or_empty(self.spark, self.data_path, self._full_schema()).where(chosen)

    def done(self, run_id: str) -> bool:
        return path_exists(self.spark, os.path.join(self.path, "_runs", run_id, "_SUCCESS"))

    def _mark(self, run_id: str) -> None:
        _record_run(self.spark, self.path, run_id)

    def upsert(self, source: DataFrame, run_id: str, note: Callable[[DataFrame], None] | None = None) -> bool:
        """Merge ``source`` (one row per key) into the table; False when ``run_id`` was already applied.

        ``note`` is given the new rows before the table changes, and again only if the run stopped before that.
        """
        if self.done(run_id):
            return False
        stage = os.path.join(self.path, "_staging", run_id)
        if not path_exists(self.spark, os.path.join(stage, "_SUCCESS")):
            src = materialize(source.select(*self.schema.fieldNames()).withColumn("_part", self._part()), "new-rows")
            if note is not None:
                note(src)
            merged = upsert(self._partitions(src.select("_part")), src, self.keys)
            merged.write.mode("overwrite").parquet(stage)
        staged = self.spark.read.schema(self._full_schema()).parquet(stage)
        with unsorted_writes(self.spark):
            staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_part").parquet(self.data_path)
        self._mark(run_id)
        return True


class AppendTable:
    """An append-only table whose runs are recorded, so a replayed run appends nothing twice."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by or []

    @property
    def data_path(self) -> str:
        return os.path.join(self.path, "data")

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.data_path, self.schema).select(*self.schema.fieldNames())

    def done(self, run_id: str) -> bool:
        return path_exists(self.spark, os.path.join(self.path, "_runs", run_id, "_SUCCESS"))

    def before(self, run_id: str) -> DataFrame:
        """Rows of the runs that sort before ``run_id``, whatever a stopped attempt at it has left."""
        full = StructType(list(self.schema.fields)).add("run", "string", True)
        return read_or_empty(self.spark, self.data_path, full).where(F.col("run") < run_id).select(*self.schema.fieldNames())

    def of_run(self, run_id: str) -> DataFrame:
        """Rows that ``run_id`` appended."""
        return read_or_empty(self.spark, os.path.join(self.data_path, f"run={run_id}"), self.schema).select(*self.schema.fieldNames())

    def newest(self, keys: list[str]) -> DataFrame:
        """Of the rows that share ``keys`` those of the run that sorts last."""
        full = StructType(list(self.schema.fields)).add("run", "string", True)
        return last_by(read_or_empty(self.spark, self.data_path, full), keys, [F.col("run")]).select(*self.schema.fieldNames())

    def append(self, rows: DataFrame, run_id: str) -> bool:
        """Append ``rows`` once per ``run_id``: each run's rows go to their own folder, replaced on replay."""
        if self.done(run_id):
            return False
        out = rows.select(*self.schema.fieldNames())
        w = out.write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(os.path.join(self.data_path, f"run={run_id}"))
        _record_run(self.spark, self.path, run_id)
        return True


class CarriedTable:
    """Rows that one micro-batch leaves for the next.

    Two folders take turns, so a micro-batch that is repeated after a stop still
    finds what it read the first time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def before(self, batch: int) -> DataFrame:
        return read_or_empty(self.spark, os.path.join(self.path, f"turn={(batch + 1) % 2}"), self.schema).select(*self.schema.fieldNames())

    def leave(self, rows: DataFrame, batch: int) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(os.path.join(self.path, f"turn={batch % 2}"))
