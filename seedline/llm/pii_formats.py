"""PII formats: how each type of value is detected, validated, encoded as digits and formatted back to text."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from seedline.llm.feistel import bind_once

MONTHS = "January February March April May June July August September October November December".split()
SHORT_MONTHS = [name[:3] for name in MONTHS]

# Country codes by IBAN length, from the ISO 13616 registry.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _matches(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return _matches(value, pattern).cast("array<bigint>")


def replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of ``pattern`` in ``value`` with the elements of ``replacements``, in order."""
    segments = F.split(value, pattern, -1)
    return F.concat_ws(
        "",
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
    )


class PiiFormat:
    """Base class for PII formats. By default, all decimal digits after the first ``kept`` are permuted."""

    kind: str
    pattern: str

    def parts(self, match: Column) -> Column | None:
        """Split a match into values and the text between them; null for a single value or a different format."""
        return None

    def valid(self, value: Column) -> Column:
        """Return whether a pattern match is a valid value of this format."""
        return F.lit(True)

    def kept(self, value: Column) -> Column:
        """Return the number of leading digits to preserve."""
        return F.lit(0)

    def digits(self, value: Column) -> Column:
        """Encode the part of a valid value to be permuted as an array of numbers."""
        return F.slice(_extract_numbers(value), self.kept(value) + 1, F.length(value))

    def radices(self, value: Column) -> Column:
        """Return the number of possible values for each element of ``digits``."""
        return F.transform(self.digits(value), lambda _: F.lit(10))

    def write(self, value: Column, digits: Column) -> Column:
        """Build a valid value from ``digits``, preserving the formatting of ``value``."""
        return replace_matches(
            value,
            "[0-9]",
            F.concat(F.slice(_extract_numbers(value), 1, self.kept(value)), digits),
        )


class Phone(PiiFormat):
    """Phone numbers. North American ones map consistently with or without +1; others preserve the first two digits."""

    kind = "phone"
    pattern = (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        r"|\+1(?:[ .-]?[0-9]){10}"
        r"|\+[2-9](?:[ .-]?[0-9]){7,14}"
    )

    def kept(self, value: Column) -> Column:
        return F.when(value.rlike(r"^\+[2-9]"), 2).otherwise(
            F.size(_extract_numbers(value)) - 10
        )


class Card(PiiFormat):
    """Luhn-valid card numbers. Pseudonyms are also Luhn-valid and preserve the first digit (two if it is a 2).

    A longer run of four-digit groups is scanned left to right with a sliding window of four groups.
    """

    kind = "card"
    _ISSUER = "(?:2[1-9]|[3-6][0-9])[0-9]{2}"
    _GROUP = "[ -][0-9]{4}"
    # Don't consume an extra group if it starts a date, an email address or a 15-digit card number.
    _MORE_GROUPS = (
        rf"(?:{_GROUP}(?![-/][0-9]{{1,2}}[-/]|[\w.%+-]{{0,64}}@|[ -][0-9]{{6}}[ -]))*"
    )
    pattern = f"{_ISSUER}(?:[0-9]{{9,15}}|(?:{_GROUP}){{3}}{_MORE_GROUPS}|[ -][0-9]{{6}}[ -][0-9]{{5}})"

    def parts(self, match: Column) -> Column:
        group_length = len("1234 ")
        card_length = len("1234 1234 1234 1234")

        def add_card_boundaries(boundaries: Column, start: Column) -> Column:
            is_card = (start >= F.element_at(boundaries, -1)) & self.valid(
                F.substr(match, start, F.lit(card_length))
            )
            return F.when(
                is_card, F.concat(boundaries, F.array(start, start + card_length))
            ).otherwise(boundaries)

        def split_at_boundaries(boundaries: Column) -> Column:
            ends = F.array_append(
                F.slice(boundaries, 2, F.size(boundaries)), F.length(match) + 1
            )
            return F.zip_with(
                boundaries, ends, lambda start, end: F.substr(match, start, end - start)
            )

        starts = F.sequence(
            F.lit(1), F.length(match) - card_length + 1, F.lit(group_length)
        )
        has_extra_groups = match.rlike(f"^{self._ISSUER}(?:{self._GROUP}){{4,}}$")
        return F.when(
            has_extra_groups,
            F.aggregate(
                starts, F.array(F.lit(1)), add_card_boundaries, split_at_boundaries
            ),
        )

    @staticmethod
    def _check_digit(payload: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = F.transform(
            F.reverse(payload),
            lambda digit, i: F.when(i % 2 == 0, doubled[digit]).otherwise(digit),
        )
        return F.pmod(
            F.aggregate(terms, F.lit(0).cast("bigint"), lambda acc, term: acc - term),
            10,
        )

    def valid(self, value: Column) -> Column:
        return value.rlike(f"^{self._ISSUER}.{{9,15}}$") & (
            self.write(value, self.digits(value)) == value
        )

    def digits(self, value: Column) -> Column:
        return _extract_numbers(value, "(?<!^2?)[0-9](?!$)")

    def write(self, value: Column, digits: Column) -> Column:
        payload = F.concat(_extract_numbers(value, "(?<=^2?)[0-9]"), digits)
        return replace_matches(
            value, "[0-9]", F.concat(payload, F.array(self._check_digit(payload)))
        )


class Iban(PiiFormat):
    """IBANs with a valid country-specific length and check digits. Pseudonyms are also valid and preserve the letters."""

    kind = "iban"
    pattern = "(?=[A-Z]{2}[0-9]{2})(?:%s)" % "|".join(
        f"(?:{'|'.join(countries.split())})..(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    )

    def valid(self, value: Column) -> Column:
        return self.write(value, self.digits(value)) == value

    def kept(self, value: Column) -> Column:
        return F.lit(2)

    def write(self, value: Column, digits: Column) -> Column:
        def update_mod97(remainder: Column, char: Column) -> Column:
            return (
                F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int")
                % 97
            )

        def with_check_digits(account: Column) -> Column:
            country = F.substring(value, 1, 2)
            remainder = F.aggregate(
                _matches(F.concat(account, country, F.lit("00")), "[A-Z0-9]"),
                F.lit(0),
                update_mod97,
            )
            return F.format_string("%s%02d%s", country, 98 - remainder, account)

        return bind_once(
            replace_matches(F.substr(value, F.lit(5)), "[0-9]", digits),
            with_check_digits,
        )


class SocialSecurityNumber(PiiFormat):
    """Issuable US Social Security numbers: no field is zero, and the area number is below 900 and not 666."""

    kind = "ssn"
    pattern = r"(?!000|666)[0-8][0-9]{2}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"

    def digits(self, value: Column) -> Column:
        fields = _extract_numbers(value, "[0-9]+")
        return F.array(
            fields[0] - 1 - (fields[0] > 666).cast("int"), fields[1] - 1, fields[2] - 1
        )

    def radices(self, value: Column) -> Column:
        return F.lit([898, 99, 9999])

    def write(self, value: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class IpAddress(PiiFormat):
    """IPv4 addresses. Each octet stays below 256 and preserves its number of digits."""

    kind = "ip"
    pattern = r"\.".join(["(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"] * 4)

    @staticmethod
    def _by_width(value: Column, choices: list[int]) -> Column:
        return F.transform(
            _matches(value, "[0-9]+"),
            lambda octet: F.element_at(F.lit(choices), F.length(octet)),
        )

    def digits(self, value: Column) -> Column:
        return F.zip_with(
            _extract_numbers(value, "[0-9]+"),
            self._by_width(value, [0, 10, 100]),
            lambda octet, offset: octet - offset,
        )

    def radices(self, value: Column) -> Column:
        return self._by_width(value, [10, 90, 156])

    def write(self, value: Column, digits: Column) -> Column:
        octets = F.zip_with(
            digits,
            self._by_width(value, [0, 10, 100]),
            lambda digit, offset: digit + offset,
        )
        return replace_matches(value, "[0-9]+", octets)


class Email(PiiFormat):
    """Email addresses, mapped case-insensitively. Preserves the TLD and character classes (digit, Latin, Russian)."""

    kind = "email"
    pattern = r"[A-Za-z0-9А-я][\p{L}0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
    _SYMBOL = r"[A-Za-z0-9А-я](?=.*\.)"
    # Each alphabet is defined by its first and last character; alphabets are listed in code point order.
    _ALPHABETS = [
        "".join(map(chr, range(ord(first), ord(last) + 1)))
        for first, last in ("09", "AZ", "az", "АЯ", "ая")
    ]

    def _alphabet(self, char: Column) -> Column:
        return F.coalesce(
            *[F.when(char <= alphabet[-1], alphabet) for alphabet in self._ALPHABETS]
        )

    def digits(self, value: Column) -> Column:
        return F.transform(
            _matches(value, self._SYMBOL),
            lambda char: F.position(char, self._alphabet(char)) - 1,
        )

    def radices(self, value: Column) -> Column:
        return F.transform(
            _matches(value, self._SYMBOL), lambda char: F.length(self._alphabet(char))
        )

    def write(self, value: Column, digits: Column) -> Column:
        def substitute_char(char: Column, digit: Column) -> Column:
            return F.substr(self._alphabet(char), digit.cast("int") + 1, F.lit(1))

        return replace_matches(
            value,
            self._SYMBOL,
            F.zip_with(_matches(value, self._SYMBOL), digits, substitute_char),
        )


class Date(PiiFormat):
    """Valid calendar dates from 1900 to 2099, mapped consistently across date formats.

    Dot-separated dates are day-first. Slash- or dash-separated dates are month-first unless the first number is over
    12. So that a pseudonym parses the same way, its day is over 12 only if the original's is. Leap days map to
    leap days. Days and months are zero-padded unless the original has a month name or a single-digit field.
    """

    kind = "date"
    pattern = (
        "{year}[-/]{number}[-/]{number}|{number}(?:/{number}/|-{number}-|[.]{number}[.]| {name} ){year}"
        "|{name} {number}, {year}"
    ).format(
        year="(?:19|20)[0-9]{2}",
        number="[0-9]{1,2}",
        name=f"(?=[A-Z])(?:{'|'.join(MONTHS + SHORT_MONTHS)})",
    )
    _FIELD = "[0-9]+|[A-Za-z]+"
    _FIRST_YEAR, _YEARS = 1900, 200
    # Days of a non-leap year encoded as 100 * month + day, split into days 1-12 and days 13 onward.
    _DAYS = [
        [100 * month + day for month in range(1, 13) for day in range(1, 13)],
        [
            100 * month + day
            for month in range(1, 13)
            for day in range(13, monthrange(1900, month)[1] + 1)
        ],
    ]
    # The supported range has 49 (7 * 7) leap days, starting in 1904.
    _LEAP_DAY, _LEAP_RADIX = 229, 7

    @staticmethod
    def _order(value: Column) -> Column:
        is_day_first = value.rlike("^(?:[0-9]{1,2}[. ]|1[3-9]|[2-9][0-9])")
        return (
            F.when(value.rlike("^[0-9]{4}"), "ymd")
            .when(is_day_first, "dmy")
            .otherwise("mdy")
        )

    def _with_day(
        self, value: Column, func: Callable[[Column, Column], Column]
    ) -> Column:
        """Parse ``value`` and apply ``func`` to its year offset from ``_FIRST_YEAR`` and its day, encoded as in ``_DAYS``."""

        def parse_fields(fields: Column) -> Column:
            month_from_name = F.array_position(
                F.lit(SHORT_MONTHS), F.left(fields["m"], F.lit(3))
            )
            month_day = 100 * F.coalesce(
                fields["m"].try_cast("int"), month_from_name
            ) + fields["d"].cast("int")
            return F.array(
                fields["y"].cast("int") - self._FIRST_YEAR, month_day.cast("int")
            )

        fields = F.map_from_arrays(
            F.split(self._order(value), ""), _matches(value, self._FIELD)
        )
        return bind_once(
            bind_once(fields, parse_fields), lambda parsed: func(parsed[0], parsed[1])
        )

    def _days_like(self, month_day: Column) -> Column:
        early_days, late_days = (
            F.split(F.lit(" ".join(map(str, days))), " ").cast("array<int>")
            for days in self._DAYS
        )
        return F.when(month_day % 100 <= 12, early_days).otherwise(late_days)

    def valid(self, value: Column) -> Column:
        def is_valid_date(year_offset: Column, month_day: Column) -> Column:
            return F.array_contains(self._days_like(month_day), month_day) | (
                month_day == self._LEAP_DAY
            ) & (year_offset % 4 == 0) & (year_offset > 0)

        return self._with_day(value, is_valid_date)

    def digits(self, value: Column) -> Column:
        def encode_date(year_offset: Column, month_day: Column) -> Column:
            leap_index = F.floor(year_offset / 4) - 1
            leap_case = F.when(
                month_day == self._LEAP_DAY,
                F.array(
                    F.floor(leap_index / self._LEAP_RADIX),
                    leap_index % self._LEAP_RADIX,
                ),
            )
            return leap_case.otherwise(
                F.array(
                    year_offset,
                    F.array_position(self._days_like(month_day), month_day) - 1,
                )
            )

        return self._with_day(value, encode_date)

    def radices(self, value: Column) -> Column:
        def get_radices(_: Column, month_day: Column) -> Column:
            leap_case = F.when(
                month_day == self._LEAP_DAY, F.lit([self._LEAP_RADIX] * 2)
            )
            return leap_case.otherwise(
                F.array(F.lit(self._YEARS), F.size(self._days_like(month_day)))
            )

        return self._with_day(value, get_radices)

    def write(self, value: Column, digits: Column) -> Column:
        def decode_date(_: Column, month_day: Column) -> Column:
            leap_case = F.when(
                month_day == self._LEAP_DAY,
                F.array(4 * (digits[0] * self._LEAP_RADIX + digits[1] + 1), month_day),
            )
            return leap_case.otherwise(
                F.array(digits[0], self._days_like(month_day)[digits[1]])
            )

        def format_number(number: Column) -> Column:
            return F.printf(
                F.when(value.rlike(r"[A-Z]|\b[0-9]\b"), "%d").otherwise("%02d"), number
            )

        def format_fields(date: Column) -> Column:
            month_number = F.floor(date[1] / 100)
            is_abbreviated = value.rlike(r"(?!May)[A-Z][a-z]{2}\b")
            month_name = F.when(is_abbreviated, F.lit(SHORT_MONTHS)).otherwise(
                F.lit(MONTHS)
            )[month_number - 1]
            month = F.when(value.rlike("[A-Z]"), month_name).otherwise(
                format_number(month_number)
            )
            ymd_fields = F.array(
                format_number(date[0] + self._FIRST_YEAR),
                month,
                format_number(date[1] % 100),
            )
            return F.transform(
                F.split(self._order(value), ""),
                lambda field: ymd_fields[F.position(field, F.lit("ymd")) - 1],
            )

        return replace_matches(
            value,
            self._FIELD,
            bind_once(self._with_day(value, decode_date), format_fields),
        )


# In priority order: when two formats match at the same position, the one listed first is used.
PII_FORMATS = (
    Email(),
    Iban(),
    IpAddress(),
    SocialSecurityNumber(),
    Date(),
    Phone(),
    Card(),
)
