"""DuckDB SQL equivalents of the file ingestion jobs."""

_PLAIN_FIELDS = "string_split(text, ',')"

_FIELD = '("([^"]|"")*"|[^,"]*)'

_QUOTED_FIELDS = f"""
    CASE WHEN regexp_full_match(text, '{_FIELD}(,{_FIELD})*') THEN list_transform(
        regexp_extract_all(text || ',', '{_FIELD},', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    ) END
"""


def _lines(kinds: str, fields_expr: str = _PLAIN_FIELDS) -> str:
    """Build SQL that splits files of the given kinds into lines, each with its ``fields`` and the file's ``header``."""
    return rf"""
        SELECT *, first_value(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS header
        FROM (
            SELECT *, {fields_expr} AS fields
            FROM (
                SELECT file_id, unnest(lines) AS text, generate_subscripts(lines, 1)::INT AS line_no
                FROM (SELECT file_id,
                             regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
                      FROM delivered_files WHERE kind IN ({kinds}))
            )
        )
    """


def _parse_lines_sql(
    lines_sql: str,
    columns: list[tuple[str, str, str]],
    required: bool = False,
    other_status: str = "",
) -> str:
    """Build SQL that parses lines into typed columns and a status; ``columns`` holds (name, header, type) tuples."""
    field_template = "coalesce({}, '')" if required else "nullif(nullif({}, ''), 'NA')"
    raw_columns = ", ".join(
        field_template.format(f"fields[list_position(header, '{header}')]")
        + f" AS raw_{name}"
        for name, header, _ in columns
    )
    bad_number_condition = " OR ".join(
        f"""(raw_{name} IS NOT NULL
             AND (NOT regexp_full_match(raw_{name}, '-?[0-9]+') OR try_cast(raw_{name} AS {data_type}) IS NULL))"""
        for name, _, data_type in columns
        if data_type != "TEXT"
    )
    typed_columns = ", ".join(
        f"CASE WHEN status = 'ok' THEN try_cast(raw_{name} AS {data_type}) END AS {name}"
        for name, _, data_type in columns
    )
    return f"""
        SELECT file_id, line_no, status, {typed_columns}
        FROM (
            SELECT *, CASE WHEN (len(fields) = len(header)) IS NOT TRUE THEN 'bad_shape'
                           WHEN {bad_number_condition} THEN 'bad_number' {other_status} ELSE 'ok' END AS status
            FROM (SELECT *, {raw_columns} FROM ({lines_sql}) WHERE line_no > 1 AND text <> '')
        )
    """


INGEST_RESULT_FILES = _parse_lines_sql(
    _lines("'results'"),
    [
        ("season", "Season", "BIGINT"),
        ("day_num", "DayNum", "INT"),
        ("w_team_id", "WTeamID", "BIGINT"),
        ("w_score", "WScore", "INT"),
        ("l_team_id", "LTeamID", "BIGINT"),
        ("l_score", "LScore", "INT"),
        ("w_loc", "WLoc", "TEXT"),
        ("num_ot", "NumOT", "INT"),
    ],
)

_SEED_LINES = _parse_lines_sql(
    _lines("'seedings'"),
    [
        ("season", "Season", "BIGINT"),
        ("seed_code", "Seed", "TEXT"),
        ("team_id", "TeamID", "BIGINT"),
    ],
    required=True,
    other_status="WHEN NOT regexp_full_match(substr(raw_seed_code, 2, 2), '[0-9]{2}') THEN 'bad_seed'",
)

INGEST_SEED_FILES = (
    f"SELECT *, substr(seed_code, 2, 2)::INT AS seed FROM ({_SEED_LINES})"
)

INGEST_HISTORY_FILES = _parse_lines_sql(
    f"""SELECT * REPLACE (list_transform(header, lambda name: regexp_replace(lower(name), '[ .]', '_', 'g')) AS header)
        FROM ({_lines("'history'", _QUOTED_FIELDS)})""",
    [
        ("date_text", "date", "TEXT"),
        ("round", "round", "TEXT"),
        ("region", "region", "TEXT"),
        ("winning_seed", "winning_seed", "INT"),
        ("winner", "winner", "TEXT"),
        ("winning_score", "winning_score", "INT"),
        ("losing_seed", "losing_seed", "INT"),
        ("loser", "loser", "TEXT"),
        ("losing_score", "losing_score", "INT"),
        ("overtime", "overtime", "INT"),
    ],
)

INFER_FILE_SCHEMAS = rf"""
    WITH cells AS (
        SELECT file_id, line_no, generate_subscripts(fields, 1)::INT AS position, unnest(header) AS header,
               unnest(fields) AS field
        FROM ({_lines("'results', 'seedings'")}) lines
        WHERE len(fields) = len(lines.header) AND lines.header <> ['']
    )
    SELECT file_id, position, header,
           CASE WHEN count(value) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(value) AS value_count
    FROM (SELECT *, CASE WHEN line_no > 1 AND field NOT IN ('', 'NA') THEN field END AS value FROM cells)
    GROUP BY 1, 2, 3
"""
