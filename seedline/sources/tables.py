"""Read the input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seedline.sources.schemas import SCHEMAS


class MissingInputError(ValueError):
    """Raised when a required input table or column is missing."""


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def escape_glob(path: str) -> str:
    """Escape special characters so that ``path`` matches literally in a Hadoop glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [load_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int
) -> DataFrame:
    """Read an input table as a file stream, limited to ``max_batch_bytes`` per micro-batch."""
    # The file stream source accepts a single file only as a glob; this pattern matches a file or a directory.
    pattern = get_table_path(escape_glob(str(data_dir)), f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(pattern)
    )


def require_columns(
    spark: SparkSession, data_dir: str, required_columns: Mapping[str, Iterable[str]]
) -> None:
    """Raise ``MissingInputError`` unless every listed table exists and has its required columns.

    Reading with a declared schema fills missing columns with nulls, so jobs that overwrite tables validate first.
    """
    errors = []
    for name, columns in required_columns.items():
        try:
            actual_columns = spark.read.parquet(get_table_path(data_dir, name)).columns
        except AnalysisException as error:
            errors.append(f"{name} cannot be read ({error.getCondition()})")
        else:
            errors += [
                f"{name} has no column {column}"
                for column in columns
                if column not in actual_columns
            ]
    if errors:
        raise MissingInputError("; ".join(errors))


def list_input_files(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> DataFrame:
    """List the ``path``, ``length`` and ``modified`` time of each file in the tables, without opening the files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([get_table_path(data_dir, name) for name in names])
    return files_df.selectExpr(
        "_metadata.file_path AS path", "length", "modificationTime AS modified"
    )


def compute_listing_fingerprint(files_df: DataFrame) -> str:
    """Return a short, order-independent hash of a file listing from ``list_input_files``."""
    summary = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*files_df.columns))
    ).first()
    return hashlib.sha256(repr(tuple(summary)).encode()).hexdigest()[:12]


def compute_input_fingerprint(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> str:
    """Return a short hash of the tables' file listing, which changes when a file is added or rewritten."""
    return compute_listing_fingerprint(list_input_files(spark, data_dir, names))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that no Python workers are needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
