"""Format-preserving pseudonymization of PII, using only Spark expressions and no shuffle.

Each value is mapped through a keyed permutation of all values of its format. The mapping is one-to-one
and consistent across documents and runs, needs no lookup table, and can be reversed by anyone who has
the key. A derived key appears in Spark query plans, so plans and event logs must be protected like the
key itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedline.functions.text import quoted
from seedline.llm.feistel import bind_once, permute
from seedline.llm.pii_formats import PII_FORMATS, PiiFormat, replace_matches

# A match must not be part of a longer word or dotted number, although a date may be followed by its time.
_LEFT_BOUNDARY_PATTERN = r"(?<![A-Za-z0-9])(?<![0-9]\.)"
_RIGHT_BOUNDARY_PATTERN = r"(?:(?=T[0-9])|(?![A-Za-z0-9]|\.[0-9]))"


def _split_match(match: Column, formats: Sequence[PiiFormat]) -> Column:
    return F.coalesce(
        *[parts for fmt in formats if (parts := fmt.parts(match)) is not None],
        F.array(match),
    )


def _read(value: Column, formats: Sequence[PiiFormat]) -> Column:
    """Parse a match into a struct of format, kind, digits and radices, or null if it is invalid."""

    def parse_as(index: int, fmt: PiiFormat) -> Column:
        fields = F.struct(
            F.lit(index).alias("format"),
            F.lit(fmt.kind).alias("kind"),
            fmt.digits(value).cast("array<bigint>").alias("digits"),
            fmt.radices(value).cast("array<bigint>").alias("radices"),
        )
        return F.when(
            value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.valid(value), fields)
        )

    return F.coalesce(*[parse_as(index, fmt) for index, fmt in enumerate(formats)])


def _replace(
    value: Column, parsed: Column, formats: Sequence[PiiFormat], key: str, restore: bool
) -> Column:
    def format_digits(digits: Column) -> Column:
        cases = [
            F.when(parsed["format"] == index, fmt.write(value, digits))
            for index, fmt in enumerate(formats)
        ]
        return F.coalesce(*cases)

    derived_key = F.concat(
        F.lit(hashlib.sha256(key.encode()).hexdigest()), parsed["kind"]
    )
    permuted = permute(
        parsed["digits"], parsed["radices"], derived_key, backwards=restore
    )
    return F.when(parsed.isNull(), value).otherwise(bind_once(permuted, format_digits))


def _count_replacements(kind: str) -> Column:
    return (
        F.size(F.filter(F.flatten("read"), lambda parsed: parsed["kind"] == kind))
        .cast("bigint")
        .alias(f"n_{kind}")
    )


def pseudonymize(
    docs: DataFrame,
    key: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    formats: Sequence[PiiFormat] = PII_FORMATS,
    restore: bool = False,
) -> DataFrame:
    """Return ``doc_id``, the full pseudonymized ``text``, and total and per-kind replacement counts for each row.

    Matches that fail validation, such as 30 February or a card number with a wrong Luhn digit, are left unchanged.
    When candidates overlap, the leftmost one is used.

    ``restore`` reverses the pseudonymization; only a date's zero padding or month abbreviation can differ from
    the original. The exception is a card number that directly follows another four-digit group from 2100 to 6999:
    one time in ten, that group and the pseudonym's first three groups are mistaken for the card number.

    Null and empty texts are unchanged and have counts of 0. Rows are processed independently, so duplicate
    rows and null ids pass through, and empty input gives empty output. Other columns are ignored.
    """
    if not key:
        raise ValueError("Pseudonyms need a key.")
    pii_pattern = f"{_LEFT_BOUNDARY_PATTERN}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY_PATTERN}"
    text = F.col("text")
    n_replaced = F.size(F.array_compact(F.flatten("read"))).cast("bigint")
    # Every format contains a digit or an at sign, so prefilter on those, which is much cheaper than the full regex.
    matches = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pii_pattern), 0)
    ).otherwise(F.array())

    def build_replacement(values: Column, parsed_values: Column) -> Column:
        return F.concat_ws(
            "",
            F.zip_with(
                values,
                parsed_values,
                lambda x, parsed: _replace(x, parsed, formats, key, restore),
            ),
        )

    pseudonyms = F.zip_with("values", "read", build_replacement)
    return (
        docs.select(
            F.col(quoted(id_col)).alias("doc_id"),
            F.col(quoted(text_col)).cast("string").alias("text"),
        )
        .withColumn(
            "values", F.transform(matches, lambda match: _split_match(match, formats))
        )
        .withColumn(
            "read",
            F.transform(
                "values",
                lambda values: F.transform(values, lambda x: _read(x, formats)),
            ),
        )
        .select(
            "doc_id",
            F.when(n_replaced > 0, replace_matches(text, pii_pattern, pseudonyms))
            .otherwise(text)
            .alias("text"),
            n_replaced.alias("n_replaced"),
            *map(_count_replacements, dict.fromkeys(fmt.kind for fmt in formats)),
        )
    )
