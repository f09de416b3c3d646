"""End-to-end tests of the five pipeline stages, with one injected case per stage. The toxic text is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seedline.llm import bpe
from seedline.llm.corpus import read_table
from seedline.llm.jobs import load_default_vocabulary
from seedline.session import scratch_table
from seedline.sources.tables import create_local_df
from tests.helpers import to_sorted_tuples
from tests.llm.samples import EDGE_CASE_ROWS, documents, replace_words, make_random_text

CLEAN_ROWS = [(n, make_random_text(n, 120)) for n in range(10, 40)]
TOXIC_ROWS = [
    (50 + n, f"{make_random_text(50 + n, 60)} stupid worthless idiot") for n in range(6)
]
INJECTED_ROWS = [
    (1, make_random_text(10, 120)),
    (2, replace_words(make_random_text(11, 120), 60)),
    (3, f"{make_random_text(3, 50)} {make_random_text(70, 12)}"),
]


def write_corpus(spark, data_dir, rows):
    tables = {
        "documents": documents(spark, rows),
        "benchmark": create_local_df(
            spark, [(1, make_random_text(70, 30))], "item_id bigint, text string"
        ),
        "labels": create_local_df(
            spark, [(50, 1), (51, 1), (12, 0), (13, 0)], "doc_id bigint, toxic int"
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stage_outputs(spark, tmp_path_factory):
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_ROWS + TOXIC_ROWS + INJECTED_ROWS + EDGE_CASE_ROWS,
    )
    outputs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(scratch_table(stage(spark, outputs[-1], data_dir)))
    return outputs


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [(0, [50, 51, 52, 53, 54, 55]), (1, [1, 901, 905, None, None]), (2, [2]), (3, [3])],
)
def test_each_filter_drops_expected_rows_and_preserves_the_rest(
    stage_outputs, stage, dropped
):
    input_df, output_df = stage_outputs[stage : stage + 2]
    assert output_df.dtypes == input_df.dtypes
    dropped_rows = [
        tuple(row) for row in input_df.orderBy(F.asc_nulls_last("doc_id")).collect()
    ]
    for row in output_df.collect():
        dropped_rows.remove(row)
    assert [row[0] for row in dropped_rows] == dropped


def test_tokens_decode_to_retained_documents(stage_outputs):
    *_, retained_df, tokens_df = stage_outputs
    decoded = (
        bpe.decode(F.col("ids"), load_default_vocabulary()).cast("string").alias("text")
    )
    assert to_sorted_tuples(tokens_df.select("doc_id", decoded)) == to_sorted_tuples(
        retained_df.select("doc_id", "text")
    )


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert tokens_df.columns == ["doc_id", "n_tokens", "ids"] and tokens_df.isEmpty()
