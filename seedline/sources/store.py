"""Versioned Parquet tables with atomic commits.

Each write creates a new segment directory inside the table and is committed once a numbered manifest
references it. A manifest describes a complete version, so opening a table reads one small file regardless
of the length of its history. Files are never modified or deleted, so a failed job leaves the previous version
readable and a job can read the table it is overwriting. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from seedline.functions.text import quoted
from seedline.operators.joins import skew_aware_anti_join, lookup, stack
from seedline.session import run_in_parallel
from seedline.sources.files import Folder
from seedline.sources.tables import escape_glob

logger = logging.getLogger(__name__)

# Tombstone flag: an upserted row with this column set to true deletes its key instead of updating it.
DELETED_COLUMN = "_deleted"

SEASON_PARTITION_COLUMNS = ("season",)

_SEGMENT_DIR_PATTERN = re.compile(r"(\d+)-(?:snapshot|append|upsert)(?:-\d+)?")
_TAG_PATTERN = re.compile(r"[\w-]+")


class _Segment(NamedTuple):
    """Manifest entry for one data directory. For appends, ``tier`` is the number of times its rows were compacted."""

    folder: str
    kind: str
    tags: list[str]
    tier: int
    partition_by: list[str]
    schema: dict
    source: str | None = None


def _get_manifest_name(version: int) -> str:
    return f"_manifest-{version:08d}.json"


class StoredTable:
    """A versioned table stored at ``path``, with upserts matched on the ``key`` columns.

    Snapshots are partitioned by the integer columns in ``partition_by`` to enable partition pruning.
    Readers do not need to specify the partition columns or the key.

    Each write accepts an optional ``tag`` as an idempotency key. A write whose tag is already in the table
    is skipped, so it is safe to replay a micro-batch or a step of a restarted job. To keep reads cheap, every
    ``writes_per_fold`` upserts are compacted into a new snapshot, and the same number of appends into one
    larger append. Compaction retains only the tags of the base snapshot and the latest write.

    A write can also record a ``source``, which identifies the input state that the table reflects. It is
    committed atomically with the rows and carried forward until a new one is given or the table is replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        writes_per_fold: int = 32,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.key = list(key)
        self.writes_per_fold = max(writes_per_fold, 2)
        self.partition_by = list(partition_by)
        self._files = Folder(spark, self.path)
        self._known_version = 0
        self._last_opened: tuple[int, list[_Segment]] = (0, [])

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def has(self, tag: str) -> bool:
        """Return whether the current version includes a committed write with this tag."""
        return any(tag in segment.tags for segment in self._writes(self.version()))

    def source(self) -> str | None:
        """Return the input state that the current version reflects, or None if none was recorded."""
        segments = self._writes(self.version())
        return segments[-1].source if segments else None

    def version(self) -> int:
        """Return the latest committed version. Manifest numbers are contiguous, so exponential search finds it."""
        version, step = self._known_version, 1
        while self._files.has(_get_manifest_name(version + step)):
            version, step = version + step, step * 2
        while step := step // 2:
            version += step * self._files.has(_get_manifest_name(version + step))
        self._known_version = version
        return version

    def replace(
        self, rows: DataFrame, tag: str | None = None, source: str | None = None
    ) -> StoredTable:
        """Overwrite the table with ``rows``."""
        self._write(rows, "snapshot", tag, source)
        return self

    def append(self, rows: DataFrame, tag: str | None = None) -> StoredTable:
        """Append ``rows`` to a table that has no key."""
        if self.key:
            raise ValueError(f"{self.path} has a key, so rows must be upserted.")
        return self.insert(rows, tag)

    def insert(
        self, rows: DataFrame, tag: str | None = None, source: str | None = None
    ) -> StoredTable:
        """Insert ``rows`` without deduplicating. Duplicate keys are allowed, but previously upserted keys are not."""
        self._write(rows, "append", tag, source or self.source())
        for tier in count():
            tier_segments = [
                segment
                for segment in self._writes(self.version())
                if (segment.kind, segment.tier) == ("append", tier)
            ]
            if len(tier_segments) < self.writes_per_fold:
                return self
            self._write_folder(
                self._scan(tier_segments).hint("rebalance"),
                "append",
                tier_segments[-1].tags,
                self.source(),
                tier_segments,
            )

    def upsert(
        self, rows: DataFrame, tag: str | None = None, source: str | None = None
    ) -> StoredTable:
        """Upsert ``rows``, replacing all stored rows with a matching key. Keys must be unique within ``rows``.

        Only the changes are written. Rows where ``DELETED_COLUMN`` is true delete their key.
        """
        if not self.key:
            raise ValueError(f"{self.path} needs a key for upserts.")
        changes_df = (
            rows
            if DELETED_COLUMN in rows.columns
            else rows.withColumn(DELETED_COLUMN, F.lit(False))
        )
        self._write(
            changes_df.withMetadata(DELETED_COLUMN, {"key": self.key}),
            "upsert",
            tag,
            source or self.source(),
        )
        if len(segments := self._writes(self.version())) > self.writes_per_fold:
            self._write_folder(
                self.read(),
                "snapshot",
                segments[0].tags[:1] + segments[-1].tags,
                self.source(),
            )
        return self

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest version, or an earlier ``version`` whose segments have not been deleted."""
        segments = self._writes(self.version() if version is None else version)
        if not segments:
            raise FileNotFoundError(f"No finished table at {self.path}")
        snapshot, appends, upserts = (
            [segment for segment in segments if segment.kind == kind]
            for kind in ("snapshot", "append", "upsert")
        )
        base_dfs = [self._scan(group) for group in (snapshot, appends) if group]
        if not upserts:
            return stack(base_dfs)
        key = StructType.fromJson(upserts[-1].schema)[DELETED_COLUMN].metadata["key"]
        changes_df = self._latest_changes(upserts, key)
        return stack(
            [
                *(skew_aware_anti_join(df, changes_df, key) for df in base_dfs),
                changes_df.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN),
            ]
        )

    def read_matching(self, rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Semi-join the table with ``rows`` on ``join_keys``. For a small batch, the table is scanned but not shuffled."""
        return lookup(
            self.read(), rows.select(*join_keys).distinct(), join_keys, "left_semi"
        )

    def superseded(self) -> list[str]:
        """List segment directories that the current version no longer references.

        The table owner's retention policy may delete these, but must keep all manifests.
        """
        version = self.version()
        active_dirs = {segment.folder for segment in self._writes(version)}
        dir_matches = filter(
            None,
            map(_SEGMENT_DIR_PATTERN.fullmatch, self._files.names() if version else []),
        )
        return [
            f"{self.path}/{match[0]}"
            for match in dir_matches
            if int(match[1]) <= version and match[0] not in active_dirs
        ]

    def _latest_changes(
        self, upserts: Sequence[_Segment], key: Sequence[str]
    ) -> DataFrame:
        changes_df = self._scan(upserts)
        if len(upserts) == 1:
            return changes_df
        commit_version = F.regexp_extract(
            "_metadata.file_path", r"/(\d+)-upsert[^/]*/[^/]*$", 1
        ).cast("int")
        value_struct = F.struct(
            *[name for name in changes_df.columns if name not in key]
        )
        latest_df = changes_df.groupBy(*key).agg(
            F.max_by(value_struct, commit_version).alias("_values")
        )
        return latest_df.select(*key, "_values.*").select(*changes_df.columns)

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        schema = StructType.fromJson(segments[-1].schema)
        df = self.spark.read.schema(schema).parquet(
            *[escape_glob(f"{self.path}/{segment.folder}") for segment in segments]
        )
        return (
            df.selectExpr(*map(quoted, schema.names))
            if segments[-1].partition_by
            else df
        )

    def _write(
        self, rows: DataFrame, kind: str, tag: str | None, source: str | None
    ) -> None:
        if tag is not None and not _TAG_PATTERN.fullmatch(tag):
            raise ValueError(
                f"A tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        if tag is None or not self.has(tag):
            self._write_folder(rows, kind, [tag] if tag else [], source)

    def _write_folder(
        self,
        rows: DataFrame,
        kind: str,
        tags: list[str],
        source: str | None,
        compacted_segments: Sequence[_Segment] = (),
    ) -> None:
        """Write ``rows`` as a new segment and commit the next version, in which it replaces ``compacted_segments``."""
        version = self.version()
        retained_segments = (
            []
            if kind == "snapshot"
            else [
                segment
                for segment in self._writes(version)
                if segment not in compacted_segments
            ]
        )
        partition_by = self.partition_by if kind == "snapshot" else []
        if not all(
            isinstance(rows.schema[name].dataType, IntegralType)
            for name in partition_by
        ):
            raise ValueError(
                "Only integer columns can partition a table: folder names turn empty texts into nulls."
            )
        # A failed attempt at the same version may have left an orphaned directory, so pick an unused name.
        base_name = f"{version + 1:08d}-{kind}"
        folder = next(
            candidate
            for candidate in chain([base_name], (f"{base_name}-{n}" for n in count(2)))
            if not self._files.has(candidate)
        )
        output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
        output_df.write.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")

        tier = compacted_segments[0].tier + 1 if compacted_segments else 0
        segments = [
            *retained_segments,
            _Segment(
                folder, kind, tags, tier, partition_by, rows.schema.jsonValue(), source
            ),
        ]
        self._files.publish(
            _get_manifest_name(version + 1),
            json.dumps([segment._asdict() for segment in segments]),
        )
        self._known_version, self._last_opened = version + 1, (version + 1, segments)
        logger.info("Stored %s/%s", self.path, folder)

    def _writes(self, version: int) -> list[_Segment]:
        cached_version, segments = self._last_opened
        if cached_version != version:
            segments = (
                [
                    _Segment(**entry)
                    for entry in json.loads(
                        self._files.read(_get_manifest_name(version))
                    )
                ]
                if version
                else []
            )
            self._last_opened = version, segments
        return segments


def store(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` with ``rows`` and return it as read back from storage."""
    return (
        StoredTable(rows.sparkSession, f"{folder}/{name}", partition_by=partition_by)
        .replace(rows)
        .read()
    )


def store_all(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write independent tables concurrently with ``store`` and return them by name."""
    stored_dfs = run_in_parallel(
        spark, *[partial(store, df, folder, name) for name, df in tables.items()]
    )
    return dict(zip(tables, stored_dfs, strict=True))
