"""Read and write CSV files, such as the published season and tournament archives."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seedline.sources.deliveries import MISSING_VALUES
from seedline.sources.schemas import SCHEMAS
from seedline.sources.tables import get_table_path

# Maps normalized source headers (lowercase, no punctuation) to schema column names where the two differ.
HEADER_ALIASES = {
    "seed": "seed_code",
    "date": "date_text",
    "firstd1season": "first_season",
    "lastd1season": "last_season",
    "wor": "w_oreb",
    "wdr": "w_dreb",
    "wto": "w_tov",
    "lor": "l_oreb",
    "ldr": "l_dreb",
    "lto": "l_tov",
}

# Surrogate key column of each table whose row IDs are generated on import.
ROW_ID_COLUMNS = {
    "tourney_games": "game_id",
    "game_history": "history_id",
    "game_picks": "pick_id",
}


def snake_case(header: str) -> str:
    """Convert a header to snake case, e.g. 'WTeamID' to 'w_team_id' and 'Winning Seed' to 'winning_seed'."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", " ", header)
    return "_".join(re.findall(r"[^\W_]+", spaced.lower()))


def _normalize_header(name: str) -> str:
    return re.sub(r"[\W_]", "", name.lower())


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files that have the same header.

    Without a schema, types are inferred in an extra pass and headers are converted to snake case. With
    a schema, columns are matched by normalized header in any order, and missing columns are null. A value
    that cannot be cast fails the job; use ``deliveries`` for files that need row-level validation.
    """
    reader = spark.read.options(
        header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    if schema is None:
        inferred_df = reader.csv(path, inferSchema=True, nullValue="NA")
        return inferred_df.toDF(*map(snake_case, inferred_df.columns))

    raw_df = reader.csv(path)
    header_positions: dict[str, int] = {}
    for position, header in enumerate(map(_normalize_header, raw_df.columns)):
        header_positions.setdefault(
            _normalize_header(HEADER_ALIASES.get(header, header)), position
        )
    raw_df = raw_df.toDF(
        *[f"field_{position}" for position in range(len(raw_df.columns))]
    )
    columns = []
    for field in schema:
        position = header_positions.get(_normalize_header(field.name))
        raw_value = (
            F.lit(None).cast("string")
            if position is None
            else F.col(f"field_{position}")
        )
        cast_error = F.raise_error(
            F.concat(F.lit(f"{field.name} cannot hold "), raw_value)
        )
        typed_value = F.coalesce(raw_value.try_cast(field.dataType), cast_error)
        columns.append(
            F.when(~raw_value.isin(*MISSING_VALUES), typed_value).alias(field.name)
        )
    return raw_df.select(*columns)


def import_table(spark: SparkSession, path: str, data_dir: str, name: str) -> None:
    """Create the input table ``name`` from CSV files, generating row IDs if it needs them and the files have none."""
    df = read_csv(spark, path, SCHEMAS[name])
    id_column = ROW_ID_COLUMNS.get(name)
    if id_column and df.dropna(subset=id_column).isEmpty():
        df = df.withColumn(id_column, F.monotonically_increasing_id())
    df.write.parquet(get_table_path(data_dir, name))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files in a format compatible with ``read_csv``."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
