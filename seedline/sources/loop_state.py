"""Checkpoint the state of iterative jobs to shared storage without accumulating old iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seedline.session import resolve_output_dir
from seedline.sources.files import Folder


class IterationCheckpoint(Folder):
    """A new scratch directory that keeps only the latest checkpoint, plus the next one while it is being written."""

    def __init__(self, spark: SparkSession):
        self.path = resolve_output_dir(spark)
        self._steps = 0
        super().__init__(spark, self.path)

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` and return it as read back from storage.

        ``df`` may depend on the previous checkpoint, which is deleted after the write and can no longer be read.
        """
        path = f"{self.path}/step-{self._steps + 1}"
        df.write.parquet(path)
        if self._steps:
            self._system.delete(self._path_of(self._root, f"step-{self._steps}"), True)
        self._steps += 1
        return df.sparkSession.read.schema(df.schema).parquet(path)
