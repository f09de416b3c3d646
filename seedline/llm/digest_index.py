"""A distributed index of a corpus's live digests, stored as a table with one cuckoo filter per shard."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.llm.arrays import to_list_array
from seedline.llm.cuckoo import CuckooFilter, DigestShard
from seedline.session import scratch_table, task_count
from seedline.sources.store import StoredTable
from seedline.sources.tables import create_local_df

# A shard with this many digests uses about 20 MB of task memory.
DIGESTS_PER_SHARD = 1_000_000

# Changes are pre-aggregated into this many batches (waves), which caps the rows a shard receives per digest.
WAVES = 8

# Wave for existing digests during resharding. It is applied first and never produces hits.
_STORED_WAVE = -1

_SHARD_SCHEMA = "shard bigint, slots binary, digests array<bigint>, copies array<bigint>, hits array<bigint>"


def _load_cuckoo_filter(stored: pa.Table) -> CuckooFilter:
    return CuckooFilter(np.frombuffer(stored["slots"][0].as_py(), np.uint16).copy())


def _update_shard(stored: pa.Table, changes: pa.Table) -> pa.Table:
    """Apply changes to one shard in ``wave`` order; negative ``copies`` are deletions."""
    hits = empty = np.empty(0, np.int64)
    if stored.num_rows:
        shard = DigestShard(
            *(stored[name][0].values.to_numpy() for name in ("digests", "copies")),
            _load_cuckoo_filter(stored),
        )
    else:
        shard = DigestShard(empty, empty)
    waves, digests, copies = (
        changes[name].to_numpy() for name in ("wave", "digest", "copies")
    )
    for wave in np.unique(waves):
        is_insert = (waves == wave) & (copies > 0)
        is_delete = (waves == wave) & (copies < 0)
        is_hit = shard.insert(digests[is_insert], copies[is_insert]) | (
            copies[is_insert] > 1
        )
        if wave != _STORED_WAVE:
            hits = np.union1d(hits, digests[is_insert][is_hit])
        if is_delete.any():
            shard.delete(digests[is_delete], -copies[is_delete])
    arrays = {"digests": shard.digests, "copies": shard.copies, "hits": hits}
    columns = {
        name: to_list_array(np.array([0, len(values)]), values)
        for name, values in arrays.items()
    }
    shard_id = (stored if stored.num_rows else changes)["shard"][:1]
    return pa.table(
        {"shard": shard_id, "slots": [shard.cuckoo.slots.tobytes()], **columns}
    )


def _probe_shard(stored: pa.Table, asked: pa.Table) -> pa.Table:
    is_hit = (
        _load_cuckoo_filter(stored).contains(asked["digest"].to_numpy())
        if stored.num_rows
        else np.zeros(len(asked), bool)
    )
    return asked.select(["digest"]).filter(pa.array(is_hit))


@dataclass(frozen=True)
class DigestIndex:
    """An immutable version of the index. Updates write a new version to shared storage and leave this one readable.

    Input DataFrames must have a non-null 64-bit ``digest`` column. A digest is live until it has been deleted
    as many times as it was inserted. A filter that overflows is rebuilt at twice the size from its shard's
    stored digests, and when the shards reach capacity, the digests are redistributed across more shards.
    """

    shards: DataFrame
    shard_count: int = 0
    digests_per_shard: int = DIGESTS_PER_SHARD

    @classmethod
    def empty(
        cls, spark: SparkSession, digests_per_shard: int = DIGESTS_PER_SHARD
    ) -> DigestIndex:
        """Create an empty index."""
        return cls(create_local_df(spark, [], _SHARD_SCHEMA), 0, digests_per_shard)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load the index most recently saved at ``path``."""
        shards_df = StoredTable(spark, path).read()
        return cls(shards_df, **shards_df.schema["shard"].metadata)

    def save(self, path: str) -> None:
        """Overwrite the stored table at ``path`` with this version."""
        metadata = {
            "shard_count": self.shard_count,
            "digests_per_shard": self.digests_per_shard,
        }
        StoredTable(self.shards.sparkSession, path).replace(
            self.shards.withMetadata("shard", metadata)
        )

    def insert(self, df: DataFrame) -> DigestIndex:
        """Increment the reference count of each row's digest."""
        return self._change(df, 1)

    def delete(self, df: DataFrame) -> DigestIndex:
        """Decrement the reference count of each row's digest; digests that are not live are ignored."""
        return self._change(df, -1)

    def hits(self) -> DataFrame:
        """Return the candidate duplicates from the last insert: all true duplicates plus a few false positives."""
        return self.shards.select(F.explode("hits").alias("digest"))

    def live(self) -> DataFrame:
        """Return each live ``digest`` with its reference count, ``copies``."""
        return self.shards.select(F.inline(F.arrays_zip("digests", "copies"))).toDF(
            "digest", "copies"
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Return the distinct digests in ``df`` that may be live. Reads only the filters, at 2 to 4 bytes per digest."""
        filters_df = self.shards.select("shard", "slots")
        digests_df = df.select("digest").distinct()
        return _cogroup_by_shard(
            filters_df,
            digests_df,
            max(self.shard_count, 1),
            _probe_shard,
            "digest bigint",
        )

    def _change(self, df: DataFrame, sign: int) -> DigestIndex:
        incoming_df = scratch_table(
            df.select("digest", (F.monotonically_increasing_id() % WAVES).alias("wave"))
        )
        changes_df = incoming_df.groupBy("digest", "wave").agg(
            (sign * F.count("*")).alias("copies")
        )
        stored_count = self.shards.agg(F.sum(F.size("digests"))).first()[0] or 0
        required_shards = math.ceil(
            (stored_count + max(sign, 0) * incoming_df.count() + 1)
            / self.digests_per_shard
        )
        shards_df = self.shards
        shard_count = self.shard_count
        if required_shards > shard_count:
            shards_df = shards_df.limit(0)
            shard_count = max(2 * required_shards, 4 * task_count(df.sparkSession))
            changes_df = changes_df.unionByName(
                self.live().withColumn("wave", F.lit(_STORED_WAVE))
            )
        updated_df = scratch_table(
            _cogroup_by_shard(
                shards_df, changes_df, shard_count, _update_shard, _SHARD_SCHEMA
            )
        )
        return DigestIndex(updated_df, shard_count, self.digests_per_shard)


def _cogroup_by_shard(
    shards_df: DataFrame, df: DataFrame, shard_count: int, func: Callable, schema: str
) -> DataFrame:
    sharded_df = df.withColumn(
        "shard", F.pmod(F.xxhash64("digest"), F.lit(shard_count))
    )
    return (
        shards_df.groupBy("shard")
        .cogroup(sharded_df.groupBy("shard"))
        .applyInArrow(func, schema)
    )
