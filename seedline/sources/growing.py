"""Track the files of append-only input tables so downstream tables can be updated incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.sources.store import StoredTable
from seedline.sources.tables import (
    list_input_files,
    compute_listing_fingerprint,
    load_table,
)


class IncrementalInput:
    """A snapshot of the input table ``name``, exposing its ``rows`` and the ``fingerprint`` of its files.

    The file listing is persisted in ``state_dir``, keyed by fingerprint. If a stored table records that
    fingerprint as its source, any later run can determine which files it has not yet processed.
    """

    def __init__(self, spark: SparkSession, data_dir: str, name: str, state_dir: str):
        self._spark = spark
        self._prefix = f"{state_dir}/input_listings/{name}"
        # Retry if a file arrives between the two listings; it would otherwise be processed now and again later.
        while True:
            self._files = list_input_files(spark, data_dir, [name])
            self.rows = load_table(spark, data_dir, name)
            if set(self.rows.inputFiles()) <= set(self._files.inputFiles()):
                break
        self.fingerprint = compute_listing_fingerprint(self._files)
        if not (listing := self._listing(self.fingerprint)).exists():
            listing.replace(self._files.hint("rebalance"))

    def added_since(self, fingerprint: str | None) -> DataFrame | None:
        """Return the rows of files added since ``fingerprint``, without opening any other input file.

        Returns None if a full refresh is needed: the fingerprint is unknown, or one of its files was
        modified or deleted.
        """
        if fingerprint is None or not (listing := self._listing(fingerprint)).exists():
            return None
        previous_files_df = listing.read()
        if not previous_files_df.subtract(self._files).isEmpty():
            return None
        new_paths = [
            row.path for row in self._files.subtract(previous_files_df).collect()
        ]
        return self.rows.filter(F.col("_metadata.file_path").isin(new_paths))

    def _listing(self, fingerprint: str) -> StoredTable:
        return StoredTable(self._spark, f"{self._prefix}-{fingerprint}")
