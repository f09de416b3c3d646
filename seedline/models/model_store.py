"""A cache of fitted models, keyed by a hash of everything they depend on.

Training is deterministic, so a model is identified by its training data and settings. Jobs that share an output
directory therefore share their models, a rerun trains nothing, and changing an input, split or setting creates a
new model alongside the old one.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline import __version__
from seedline.functions.text import quoted
from seedline.session import resolve_output_dir
from seedline.sources.store import StoredTable

logger = logging.getLogger(__name__)


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of ``columns`` that reflects values and duplicate rows, but not row order."""
    # xxhash64 skips nulls, so add a null flag per column to keep (x, NULL) and (NULL, x) from colliding.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, columns))
    return F.expr(
        f"concat_ws(':', count(*), sum(cast(xxhash64({hash_args}) AS decimal(38, 0))))"
    )


def fingerprint(df: DataFrame, columns: Sequence[str]) -> str:
    """Return the column names and their ``checksum`` as a string. Triggers one scan of ``df``."""
    return f"{','.join(columns)}:{df.agg(checksum(columns)).collect()[0][0]}"


class ModelStore:
    """A model cache in ``<output_dir>/models``. If ``output_dir`` is omitted, a new, empty store is used."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = f"{resolve_output_dir(spark, output_dir)}/models"

    def table(self, kind: str, **key_params: object) -> StoredTable:
        """Return the table for the model identified by ``kind`` and ``key_params``. It may not exist yet."""
        cache_key = json.dumps([__version__, key_params], sort_keys=True)
        return StoredTable(
            self.spark,
            f"{self.folder}/{kind}-{hashlib.sha256(cache_key.encode()).hexdigest()[:20]}",
        )

    def fetch(
        self, kind: str, fit_fn: Callable[[], DataFrame], **key_params: object
    ) -> DataFrame:
        """Read a single-table model from the store, first calling ``fit_fn`` and saving the result on a cache miss."""
        table = self.table(kind, **key_params)
        if table.exists():
            logger.info("Reusing %s", table.path)
        else:
            table.replace(fit_fn())
        return table.read()
