"""Intermediate tables of the corpus operators, kept in the shared checkpoint folder.

A table written once and read back cuts the lineage: a lost executor costs a re-read,
not a rerun of everything before it, and repeated reads can prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.session import scratch_path


class WorkTables:
    """The intermediate tables of one operator run.

    ``keep`` writes a DataFrame and returns the stored copy.  ``drop`` deletes a table
    that this object wrote, once nothing reads it any more.  Tables behind a returned,
    still unevaluated DataFrame stay in the checkpoint folder.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self._paths: dict[int, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{len(self._paths)}-{name}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        self._alive = [*getattr(self, "_alive", []), stored]
        return stored

    def drop(self, stored: DataFrame) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths[id(stored)])
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
