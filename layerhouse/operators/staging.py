"""Compute a DataFrame once when several jobs or rounds read it."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from layerhouse.warehouse import FileSystem, shared_warehouse_dir


def staging_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for intermediate tables: under ``spark.checkpoint.dir`` (a shared
    folder on a cluster), or under the warehouse directory when none is set.

    The folder is deleted when the session's JVM ends.
    """
    base = spark.sparkContext.getCheckpointDir() or shared_warehouse_dir(spark)
    folder = f"{base.rstrip('/')}/layerhouse-{purpose}-{uuid.uuid4().hex[:12]}"
    FileSystem(spark, folder).delete_at_exit(folder)
    return folder


def computed_once(df: DataFrame, metrics: list[Column] | None = None, purpose: str = "staged"):
    """``df`` computed once, written as a Parquet table and read back, for a result several jobs read.

    One job writes the rows (under :func:`staging_folder`); later jobs read
    the files, so the upstream plan never runs again, lineage is cut and a
    lost executor costs no recomputation. The read-back table carries real
    file statistics. With ``metrics`` (aggregate columns), returns
    ``(table, values)`` where ``values`` maps each metric's name to its
    value, observed during the same write; otherwise returns the table.
    """
    spark = df.sparkSession
    path = staging_folder(spark, purpose)
    if metrics:
        obs = Observation(f"{purpose}_{uuid.uuid4().hex[:8]}")
        df.observe(obs, *metrics).write.mode("append").parquet(path)
        return spark.read.schema(df.schema).parquet(path), obs.get
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class RoundTables:
    """Intermediate results of an iterative job, written as Parquet tables and read back.

    Each result is written once under the session's checkpoint folder
    (``spark.checkpoint.dir``; the warehouse directory when none is set), so
    later rounds read files: lineage and plan statistics stay the size of one
    round however many rounds run, and a lost executor costs no replay of
    earlier rounds. Only folders written here are ever removed
    (:meth:`remove`).
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = staging_folder(spark, purpose)
        self.fs = FileSystem(spark, self.root)
        self._written: list[str] = []
        self._count = 0

    @property
    def written(self) -> list[str]:
        """Folders written so far (and not removed), oldest first."""
        return list(self._written)

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next table and return it read back from its files."""
        path = f"{self.root}/{self._count:06d}"
        self._count += 1
        df.write.mode("append").parquet(path)
        self._written.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, path: str) -> None:
        """Remove a table written here that no later read needs."""
        if path not in self._written:
            raise ValueError(f"{path} was not written by this job")
        self._written.remove(path)
        if self.fs.exists(path):
            self.fs.delete(path)
