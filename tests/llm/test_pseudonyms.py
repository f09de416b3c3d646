"""Tests for format-preserving pseudonymization. All PII values are synthetic or published test numbers."""

import random
import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from seedline.llm import jobs
from seedline.llm.feistel import permute
from seedline.llm.pseudonyms import pseudonymize
from seedline.sources.tables import create_local_df
from tests.helpers import get_final_plan, get_shared_data_dir
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents, load_shared_table

DATE_FORMATS = [
    "%Y-%m-%d",
    "%m/%d/%Y",
    "%d.%m.%Y",
    "%d/%m/%Y",
    "%d-%m-%Y",
    "%B %d, %Y",
    "%b %d, %Y",
    "%d %B %Y",
]
VALID_PII = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "2223 0031 2200 3222",
    ],
    "iban": [
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
        "BE68 5390 0754 7034",
        "NO9386011117947",
    ],
    "ssn": ["078-05-1120", "667-01-0001"],
    "ip": ["192.0.2.17", "255.255.99.0"],
    "phone": ["+1 (202) 555-0143", "202.555.0143", "+44 20 7946 0958"],
    "email": [
        "jo.doe42@mail.example.com",
        "Jo.Doe42@Mail.Example.com",
        "иван@example.com",
    ],
    "date": [
        *map(date(1984, 12, 25).strftime, DATE_FORMATS),
        "2099-12-31",
        "2000-02-29",
    ],
}
INVALID_PII = [
    "4111111111111112",
    "GB83 WEST 1234 5698 7654 32",
    "666-12-3456",
    "256.1.1.1",
    "1.2.3.4.5",
    "2023-02-30",
]
ALL_PII_VALUES = [*sum(VALID_PII.values(), []), *INVALID_PII]


@pytest.fixture(scope="module")
def results(spark):
    rows = pseudonymize(
        documents(spark, enumerate(ALL_PII_VALUES)), "test key"
    ).collect()
    return {ALL_PII_VALUES[row.doc_id]: row for row in rows}


def digits(text):
    return re.sub(r"\D", "", text)


def test_feistel_network_is_a_keyed_invertible_permutation(spark):
    domain = [list(point) for point in product(range(3), range(10), range(7))]
    points_df = create_local_df(spark, zip(domain), "point array<bigint>")
    radices = F.lit([3, 10, 7])
    permuted_df = points_df.select(
        *[permute(F.col("point"), radices, F.lit(key)).alias(key) for key in "ab"]
    )
    a, b, restored = zip(
        *permuted_df.select(
            "*", permute(F.col("a"), radices, F.lit("a"), backwards=True)
        ).collect()
    )
    assert sorted(a) == sorted(b) == list(restored) == domain
    assert sum(x == y for x, y in zip(a + a, [*b, *domain], strict=True)) < 10


def test_valid_pii_is_replaced_with_format_preserved(results):
    def to_format_mask(text):
        return re.sub(
            "[A-Z]",
            "A",
            re.sub("[a-z]", "a", re.sub("[а-я]", "я", re.sub(r"\d", "9", text))),
        )

    for pii_type, values in VALID_PII.items():
        for value in values:
            assert (
                results[value].text != value
                and results[value][f"n_{pii_type}"] == results[value].n_replaced == 1
            )
            assert "December" in value or to_format_mask(
                results[value].text
            ) == to_format_mask(value)


def test_invalid_pii_is_unchanged(results):
    assert [
        (results[value].text, results[value].n_replaced) for value in INVALID_PII
    ] == [(value, 0) for value in INVALID_PII]


def test_pseudonyms_pass_checksum_and_range_validation(results):
    for value in VALID_PII["card"]:
        reversed_digits = map(int, digits(results[value].text)[::-1])
        assert (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed_digits)
            )
            % 10
            == 0
        )
    for value in VALID_PII["iban"]:
        iban = results[value].text.replace(" ", "")
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(
        int(octet) < 256
        for value in VALID_PII["ip"]
        for octet in results[value].text.split(".")
    )
    assert 1900 <= date.fromisoformat(results["2099-12-31"].text).year <= 2099


def test_pseudonyms_are_consistent_across_formats(results):
    cards, phones, emails, dates = (
        [results[value].text for value in VALID_PII[pii_type]]
        for pii_type in ("card", "phone", "email", "date")
    )
    assert digits(cards[0]) == digits(cards[1]) and digits(phones[0]) == "1" + digits(
        phones[1]
    )
    assert emails[0] == emails[1].lower()
    assert len(set(map(datetime.strptime, dates, DATE_FORMATS))) == 1


def test_edge_case_and_pii_dense_texts_round_trip(spark):
    dense_text = (
        ", ".join(ALL_PII_VALUES)
        + " (+1 (202) 555-0143 4111111111111111 192.0.2.17. 1984-12-25T10:00 电话202-555-0143)"
    )
    rows = [(1, dense_text), (2, f"{LONG_TEXT} {dense_text}"), *EDGE_CASE_ROWS]
    pseudonymized = pseudonymize(documents(spark, rows), "test key").collect()
    assert [row.n_replaced for row in pseudonymized] == [
        len(ALL_PII_VALUES) - len(INVALID_PII) + 5
    ] * 2 + [0] * len(EDGE_CASE_ROWS)
    restored_df = pseudonymize(
        documents(spark, [row[:2] for row in pseudonymized]), "test key", restore=True
    )
    assert restored_df.select("doc_id", "text").collect() == rows


def test_dates_map_to_distinct_valid_dates_and_round_trip(spark):
    days = [date(1999, 1, 1) + timedelta(offset) for offset in range(800)]
    rows = [
        (doc_id, day.strftime("%d/%m/%Y" if day.day > 12 else "%m/%d/%Y"))
        for doc_id, day in enumerate(days)
    ]
    pseudonymized = (
        pseudonymize(documents(spark, rows), "test key")
        .select("doc_id", "text")
        .collect()
    )
    mapped_dates = [
        datetime.strptime(
            row.text, "%d/%m/%Y" if days[row.doc_id].day > 12 else "%m/%d/%Y"
        )
        for row in pseudonymized
    ]
    assert (
        len(set(mapped_dates)) == 800 and len({day.year for day in mapped_dates}) > 150
    )
    assert (
        pseudonymize(documents(spark, pseudonymized), "test key", restore=True)
        .select("doc_id", "text")
        .collect()
        == rows
    )


def test_pseudonym_is_independent_of_surrounding_text(spark, results):
    rng = random.Random(0)
    values = sum(VALID_PII.values(), [])
    prefixes = ["IBAN", "exp 2024", "no. 0012", "paid", "ref 5550"]
    suffixes = ["EUR", "BIC GKCCBEBB", "2024", "1234 5678"]
    mentions = [
        [rng.choice(prefixes), value, rng.choice(suffixes)] for value in values * 12
    ]
    mentions += [
        [first, second]
        for first in VALID_PII["card"] + VALID_PII["iban"]
        for second in values
    ]
    actual = pseudonymize(
        documents(spark, enumerate(map(" ".join, mentions))), "test key"
    ).collect()
    pseudonyms = {value: results[value].text for value in values}
    expected = [
        " ".join(pseudonyms.get(part, part) for part in mention) for mention in mentions
    ]
    assert {
        row.text: text
        for row, text in zip(actual, expected, strict=True)
        if row.text != text
    } == {}


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize(documents(spark, []), "test key").collect() == []


def test_job_pseudonymizes_emails_phones_and_ips_without_python_udfs_or_shuffle(spark):
    pseudonymized_df = jobs.pseudonymized_documents(
        spark, get_shared_data_dir("sf0.01")
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_final_plan(pseudonymized_df)
    )
    pii_pattern = re.compile(r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    texts = load_shared_table("documents")["text"]
    before = [
        value for text in texts.to_pylist() for value in pii_pattern.findall(text)
    ]
    after = [
        value
        for row in pseudonymized_df.collect()
        for value in pii_pattern.findall(row.text)
    ]
    assert before and set(before).isdisjoint(after)
    assert (
        len(set(zip(before, after, strict=True))) == len(set(before)) == len(set(after))
    )
