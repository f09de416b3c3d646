"""Tests for pseudonymization against a pure Python reference. All PII values are randomly generated."""

import hashlib
import random
from collections import Counter
from datetime import date, timedelta
from string import ascii_lowercase

import xxhash

from seedline.llm.pseudonyms import pseudonymize
from tests.llm.samples import documents

KEY = "test key"
CONTEXT_STRINGS = [
    "EUR",
    "BIC GKCCBEBB",
    "exp 2024",
    "no. 0012",
    "paid to",
    "am 7.",
    "счёт",
    "and 2023-02-30 or",
]
DAYS = [date(2001, 1, 1) + timedelta(offset) for offset in range(365)]


def feistel_encrypt(pii_type, digits, radices):
    digits = list(digits)
    key = hashlib.sha256(KEY.encode()).hexdigest() + pii_type
    for round_num in range(1, 11):
        seed = hashlib.sha384(
            f"{key}|{round_num}|{radices}|{digits[1 - round_num % 2 :: 2]}".encode()
        ).hexdigest()
        for i in range(round_num % 2, len(digits), 2):
            digest = xxhash.xxh64_digest(
                i.to_bytes(4, "little"), xxhash.xxh64_intdigest(seed.encode(), 42)
            )
            digits[i] = (digits[i] + int.from_bytes(digest, signed=True)) % radices[i]
    return digits


def join_digits(digits):
    return "".join(map(str, digits))


def card(digits):
    luhn_sum = sum(
        sum(divmod(digit * (2 - i % 2), 10))
        for i, digit in enumerate([4, *digits][::-1])
    )
    return f"4{join_digits(digits)}{-luhn_sum % 10}"


def iban(digits):
    return f"DE{98 - int(join_digits(digits) + '131400') % 97:02d}{join_digits(digits)}"


def format_in_groups_of_four(text):
    return " ".join(text[start : start + 4] for start in range(0, len(text), 4))


def email(digits):
    letters = "".join(ascii_lowercase[digit] for digit in digits)
    return f"{letters[:5]}@{letters[5:]}.example"


def make_date_format_case(date_format, late):
    days = [day for day in DAYS if (day.day > 12) == late]
    return (
        "date",
        [200, len(days)],
        lambda digits: days[digits[1]]
        .replace(year=1900 + digits[0])
        .strftime(date_format),
    )


# Each case is (PII type, radices of the free digits, function that formats those digits as a value).
FORMAT_CASES = [
    ("card", [10] * 14, card),
    ("card", [10] * 14, lambda digits: format_in_groups_of_four(card(digits))),
    ("iban", [10] * 18, iban),
    ("iban", [10] * 18, lambda digits: format_in_groups_of_four(iban(digits))),
    (
        "ssn",
        [898, 99, 9999],
        lambda digits: f"{digits[0] + 1 + (digits[0] >= 665):03d}-{digits[1] + 1:02d}-{digits[2] + 1:04d}",
    ),
    (
        "ip",
        [156, 90, 10, 156],
        lambda digits: f"{digits[0] + 100}.{digits[1] + 10}.{digits[2]}.{digits[3] + 100}",
    ),
    (
        "phone",
        [10] * 10,
        lambda digits: f"({join_digits(digits[:3])}) {join_digits(digits[3:6])}-{join_digits(digits[6:])}",
    ),
    ("email", [26] * 11, email),
    make_date_format_case("%Y-%m-%d", late=False),
    make_date_format_case("%m/%d/%Y", late=False),
    make_date_format_case("%d/%m/%Y", late=True),
    make_date_format_case("%d.%m.%Y", late=True),
]


def test_pseudonyms_match_reference_for_random_pii_in_context(spark):
    rng, texts, expected = random.Random(0), [], []
    for _ in range(200):
        segment_pairs, cases = [], rng.choices(FORMAT_CASES, k=rng.randint(1, 6))
        for pii_type, radices, formatter in cases:
            digits = [rng.randrange(radix) for radix in radices]
            segment_pairs += [
                [rng.choice(CONTEXT_STRINGS)] * 2,
                [
                    formatter(digits),
                    formatter(feistel_encrypt(pii_type, digits, radices)),
                ],
            ]
        original, pseudonymized = map(" ".join, zip(*segment_pairs, strict=True))
        texts.append(original)
        expected.append((pseudonymized, Counter(pii_type for pii_type, *_ in cases)))
    actual = sorted(pseudonymize(documents(spark, enumerate(texts)), KEY).collect())
    assert [
        (
            row.text,
            Counter({pii_type: row[f"n_{pii_type}"] for pii_type, *_ in FORMAT_CASES}),
        )
        for row in actual
    ] == expected
