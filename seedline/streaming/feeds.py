"""Streaming jobs for feeds with duplicate, out-of-order or arbitrarily late rows.

State is kept by key in Spark's state store, so the cost of a micro-batch depends only on its own rows
and no stored table is read. There is no watermark, so late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedline.functions.seeds import is_bracket_seed
from seedline.operators.corrections import (
    GAME_KEY,
    deciding_corrections,
    unusable_corrections,
    usable_corrections,
)
from seedline.operators.joins import lookup, stack
from seedline.operators.picks import FORECASTER_KEY
from seedline.session import cached, run_in_parallel, scratch_table
from seedline.sources import deliveries
from seedline.streaming.runner import MicroBatchConfig, StreamJob
from seedline.streaming.settlement import settle_picks

_LINE_STATUSES = (deliveries.OK, deliveries.BAD_SHAPE, deliveries.BAD_NUMBER)


def _deduplicate_stream(rows: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate a stream by ``key`` across micro-batches.

    Each Arrow batch is deduplicated before the shuffle, so a frequently resent row does not cause task skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "place", pa.array(range(batch.num_rows))
            )
            yield batch.take(
                indexed_keys.group_by(key)
                .aggregate([("place", "min")])["place_min"]
                .combine_chunks()
            )

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(key)


def stream_result_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Ingest each delivered results file exactly once, even if it is resent, and maintain a delivery log.

    The stored tables join on ``file_key``, a hash of the file name and content that is stable across resends.
    """
    job = StreamJob(spark, data_dir, output_dir, "live_result_files", pace)
    loaded_table, rejected_table, line_counts_table = map(
        job.table, ("loaded", "rejected", "line_counts")
    )
    log_table = job.table("log", ["file_key"])
    count_exprs = {
        f"{status}_lines": F.count_if(F.col("status") == status)
        for status in _LINE_STATUSES
    }

    files = job.follow("delivered_files").filter(
        F.col("kind") == deliveries.RESULTS.kind
    )
    files = files.selectExpr(
        "*",
        "sha2(concat_ws(':', sha2(file_name, 256), sha2(content, 256)), 256) AS file_key",
    )
    unique_files = _deduplicate_stream(
        files.select("file_key", "file_id", "kind", "content"), ["file_key"]
    )
    log_entries = files.groupBy("file_key", "file_name").agg(
        F.min("file_id").alias("file_id"), F.count("*").alias("deliveries")
    )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        events = scratch_table(batch_df)
        new_files = events.filter("deliveries IS NULL")

        def with_file_key(rows: DataFrame) -> DataFrame:
            return lookup(
                rows, new_files.select("file_id", "file_key"), ["file_id"]
            ).drop("file_id")

        with cached(deliveries.read_lines(new_files, deliveries.RESULTS)) as lines:
            valid_df, rejected_df = deliveries.separate_lines(lines)
            counts_df = lines.groupBy("file_id").agg(
                *[expr.alias(name) for name, expr in count_exprs.items()]
            )
            run_in_parallel(
                spark,
                lambda: loaded_table.append(with_file_key(valid_df), batch_tag),
                lambda: rejected_table.append(with_file_key(rejected_df), batch_tag),
                lambda: line_counts_table.append(with_file_key(counts_df), batch_tag),
            )
        log_table.upsert(
            events.dropna(subset="deliveries").select(*log_entries.columns), batch_tag
        )

    log_df = job.run(
        stack([unique_files, log_entries]), process_batch, log_table, "update"
    )
    log_with_counts = lookup(log_df, line_counts_table.read(), ["file_key"]).fillna(
        0, list(count_exprs)
    )
    return log_with_counts.select("file_id", "file_name", "deliveries", *count_exprs)


def stream_game_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Upsert the latest version of each corrected game, regardless of the order in which corrections arrive."""
    job = StreamJob(spark, data_dir, output_dir, "live_game_corrections", pace)
    games_table = job.table("games", GAME_KEY)
    rejected_table = job.table("rejected")
    corrections = job.follow("game_corrections")
    latest_df = deciding_corrections(
        _deduplicate_stream(
            usable_corrections(corrections), [*GAME_KEY, "correction_id"]
        )
    )
    invalid_df = unusable_corrections(corrections)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        events = scratch_table(batch_df)
        rejected_table.append(
            events.dropna(subset="reason").select(*invalid_df.columns), batch_tag
        )
        games_table.upsert(
            events.dropna(subset="versions").select(*latest_df.columns), batch_tag
        )

    games = job.run(
        stack([latest_df, invalid_df]), process_batch, games_table, "update"
    )
    return games.select(
        *GAME_KEY,
        "versions",
        "correction_id",
        "voided",
        "w_team_id",
        "w_score",
        "l_score",
    )


def stream_pick_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
    salts: int = 8,
) -> DataFrame:
    """Maintain each forecaster's running accuracy, buffering picks with no timeout until their game arrives.

    Only pending picks are kept in state. Each game's picks are spread across ``salts`` state keys, so ``salts``
    must not change across restarts.
    """
    job = StreamJob(spark, data_dir, output_dir, "live_pick_accuracy", pace)
    picks = job.follow("game_picks").filter(is_bracket_seed("picked_seed"))

    # Each pick emits an event with a null ``settled`` on arrival, and is counted in a second event once settled.
    settled = settle_picks(picks, job.follow("game_history"), salts)
    events = job.relay(stack([settled, picks.select(*FORECASTER_KEY)]), "events")
    scores = events.groupBy(*FORECASTER_KEY).agg(
        F.expr("coalesce(sum(settled), 0) AS settled"),
        F.expr("sum(coalesce(-settled, 1)) AS unsettled"),
        F.expr("coalesce(sum(correct), 0) AS correct"),
    )
    return job.keep_current(
        scores.withColumn("accuracy", F.try_divide("correct", "settled")),
        "scores",
        FORECASTER_KEY,
    )
