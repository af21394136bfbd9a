"""Replaces PII (numbers, dates, addresses) with keyed, format-preserving pseudonyms. Spark SQL only.

Only valid values are replaced: a card number must pass the Luhn check, a date must exist, and so
on. Pseudonyms are also valid and preserve punctuation. Equal values map to the same pseudonym in
every document, regardless of punctuation, and distinct values never collide. No lookup table is
stored and nothing is shuffled.

Some formats apply only to certain dates, such as 3/4/2020 or the day-first 25/12/2020. These dates
use a separate permutation, so they map consistently with each other but not with 2020-12-25.

This is not anonymization: anyone with the key can restore the originals, and a pseudonym may be
someone else's real number. Derived keys appear in query plans, so protect event logs like the key.
"""

import string
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.feistel import Feistel, bind

# Dates are permuted within the years 1900 to 2099, which span 73,049 = 17 * 4,297 days.
_FIRST_YEAR = 1900
_FIRST_LEAP_YEAR = 1904
_LAST_YEAR = 2099
_DAY_RADICES = (17, 4297)

# Don't match inside a longer word or decimal number, but allow a trailing time or extension.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?!(?![Tx]\d)[A-Za-z0-9]|\.\d)"

# Don't treat a year before four digit groups, such as a card's expiry, as the card's first group.
_NO_YEAR = r"(?!(?:19|20)\d\d(?:[ -]\d{4}){4})"

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"


@dataclass(frozen=True)
class PiiFormat:
    """Regex patterns for one PII type. ``rewrite`` returns the pseudonym, or null if invalid."""

    kind: str
    patterns: Collection[str]
    rewrite: Callable[[Column, Feistel], Column]

    @property
    def pattern(self) -> str:
        return "|".join(self.patterns)


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Pseudonymize every valid value matching ``PII_FORMATS`` in a text column.

    Rows of any length are processed independently, and other columns are untouched. Text that is
    null, empty or has no valid matches is returned unchanged.
    """
    return docs.withColumn(text_col, _rewrite_text(F.col(text_col), key, inverse=False))


def restore(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key."""
    return docs.withColumn(text_col, _rewrite_text(F.col(text_col), key, inverse=True))


def _rewrite_text(text: Column, key: str, inverse: bool) -> Column:
    if not key:
        raise ValueError("pseudonyms need a key")

    def rewrite_value(value: Column) -> Column:
        candidates = (
            F.when(
                _is_full_match(value, fmt.pattern),
                fmt.rewrite(value, Feistel(key, fmt.kind, inverse)),
            )
            for fmt in PII_FORMATS
        )
        return F.coalesce(*candidates, value)

    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)}){_RIGHT_BOUNDARY}"

    def rewrite_line(line: Column) -> Column:
        rewritten = _replace_matches(
            line, pattern, F.transform(_extract_matches(line, pattern), rewrite_value)
        )
        return F.when(_may_contain_pii(line), rewritten).otherwise(line)

    lines = F.transform(F.split(text, "\n"), rewrite_line)
    return F.when(_may_contain_pii(text), F.array_join(lines, "\n")).otherwise(text)


def _may_contain_pii(text: Column) -> Column:
    return text.rlike("[0-9@]")


def _is_full_match(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A(?:{pattern})\z")


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return _extract_matches(value, pattern).cast("ARRAY<INT>")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements.cast("ARRAY<STRING>"),
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    return F.array_join(segments, "")


def _rewrite_email(value: Column, permute: Feistel) -> Column:
    """Permute the ASCII letters and digits before the top-level domain, independently of case."""
    alphabets = (string.digits, string.ascii_uppercase, string.ascii_lowercase)
    char_pattern = r"[A-Za-z0-9](?=.*\.)"

    def rewrite(codes: Column) -> Column:
        alphabet_starts = F.lit([ord(alphabet[0]) for alphabet in alphabets])
        lower_bounds = F.transform(
            codes,
            lambda code: F.array_max(F.filter(alphabet_starts, lambda x: x <= code)),
        )
        radices = F.transform(
            codes, lambda code: F.when(code <= ord("9"), 10).otherwise(26)
        )
        permuted = _permute_in_ranges(lower_bounds, codes, radices, permute)
        return _replace_matches(
            value, char_pattern, F.transform(permuted, lambda code: F.char(code))
        )

    return bind(
        F.transform(_extract_matches(value, char_pattern), lambda c: F.ascii(c)),
        rewrite,
    )


def _rewrite_card(value: Column, permute: Feistel) -> Column:
    """Permute a card number, keeping the two-digit network prefix and recomputing the check digit."""

    def luhn_checksum(digits: Column) -> Column:
        doubled = F.transform(
            F.reverse(digits), lambda digit, index: digit * (1 + index % 2)
        )
        digit_sums = F.transform(doubled, lambda n: F.when(n > 9, n - 9).otherwise(n))
        return F.aggregate(digit_sums, F.lit(0), lambda acc, n: acc + n) % 10

    def with_check_digit(payload: Column) -> Column:
        return F.array_append(
            payload, (10 - luhn_checksum(F.array_append(payload, 0))) % 10
        )

    def rewrite(digits: Column) -> Column:
        permuted = permute.digits(F.slice(digits, 3, F.size(digits) - 3))
        new_digits = bind(F.concat(F.slice(digits, 1, 2), permuted), with_check_digit)
        return F.when(
            luhn_checksum(digits) == 0, _replace_matches(value, r"\d", new_digits)
        )

    return bind(_extract_numbers(value), rewrite)


def _rewrite_iban(value: Column, permute: Feistel) -> Column:
    """Permute an IBAN, keeping the country code and letters and recomputing the check digits."""
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))

    def with_check_digits(account: Column) -> Column:
        characters = _extract_matches(F.concat(account, country, F.lit("00")), r"\w")
        numbers = F.transform(characters, lambda c: F.conv(c, 36, 10).cast("int"))
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    permuted = _replace_matches(
        account, r"\d", permute.digits(_extract_numbers(account))
    )
    return F.when(
        with_check_digits(account) == value, bind(permuted, with_check_digits)
    )


def _rewrite_phone(value: Column, permute: Feistel) -> Column:
    """Permute a phone number, keeping the first one or two digits of any country code.

    The regex pattern has already validated the length.
    """
    country_code = F.regexp_extract(value, r"^\+(?:[17]|\d\D*\d)", 0)
    number = F.substr(value, F.length(country_code) + 1)
    return F.concat(
        country_code,
        _replace_matches(number, r"\d", permute.digits(_extract_numbers(number))),
    )


def _rewrite_ssn(value: Column, permute: Feistel) -> Column:
    """Permute a valid SSN: all parts are nonzero, and the area number is below 900 and not 666."""
    parts = _extract_numbers(value, r"\d+")
    area = parts[0]
    ranks = F.array(area - 1 - (area > 666).cast("int"), parts[1] - 1, parts[2] - 1)

    def format_ssn(new_ranks: Column) -> Column:
        new_area = new_ranks[0] + 1 + (new_ranks[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, new_ranks[1] + 1, new_ranks[2] + 1
        )

    is_valid = (F.array_min(parts) > 0) & (area < 900) & (area != 666)
    return F.when(is_valid, bind(permute(ranks, F.lit([898, 99, 9999])), format_ssn))


def _rewrite_ip_address(value: Column, permute: Feistel) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""

    def rewrite(octets: Column) -> Column:
        lower_bounds = F.transform(
            octets, lambda o: F.when(o < 10, 0).when(o < 100, 10).otherwise(100)
        )
        radices = F.transform(
            octets, lambda o: F.when(o < 10, 10).when(o < 100, 90).otherwise(156)
        )
        is_valid = (F.array_max(octets) < 256) & (
            _replace_matches(value, r"\d+", octets) == value
        )
        return F.when(
            is_valid,
            _replace_matches(
                value,
                r"\d+",
                _permute_in_ranges(lower_bounds, octets, radices, permute),
            ),
        )

    return bind(_extract_numbers(value, r"\d+"), rewrite)


def _rewrite_date(
    layouts: Mapping[str, str],
    move: Callable[[Column, Feistel], Column],
    value: Column,
    permute: Feistel,
) -> Column:
    """Parse a date with the first valid format and return its pseudonym in the same format."""
    parsed_dates = {
        fmt: F.when(_is_full_match(value, pattern), F.try_to_date(value, fmt))
        for fmt, pattern in layouts.items()
    }

    def format_date(new_date: Column) -> Column:
        formatted = (
            F.when(parsed.isNotNull(), F.date_format(new_date, fmt))
            for fmt, parsed in parsed_dates.items()
        )
        return F.coalesce(*formatted)

    def rewrite(date: Column) -> Column:
        in_range = F.year(date).between(_FIRST_YEAR, _LAST_YEAR)
        return F.when(in_range, bind(move(date, permute), format_date))

    return bind(F.coalesce(*parsed_dates.values()), rewrite)


def _permute_date(date: Column, permute: Feistel) -> Column:
    high_radix, low_radix = _DAY_RADICES
    start_date = F.expr(f"DATE'{_FIRST_YEAR}-01-01'")
    day_offset = F.datediff(date, start_date)
    permuted = permute(
        F.array(F.floor(day_offset / low_radix), day_offset % low_radix),
        F.lit([high_radix, low_radix]),
    )
    return bind(
        permuted,
        lambda digits: F.date_add(start_date, digits[0] * low_radix + digits[1]),
    )


def _permute_date_preserving_format(date: Column, permute: Feistel) -> Column:
    """Permute a date, preserving the day and month widths and whether the day is above 12.

    This ensures the pseudonym parses with the original format. Leap days only change year.
    """

    def is_leap_day(day: Column) -> Column:
        return (F.month(day) == 2) & (F.day(day) == 29)

    def get_format_flags(day: Column) -> Column:
        return F.array(
            F.month(day) > 9, F.day(day) > 9, F.day(day) > 12, is_leap_day(day)
        )

    def with_year(year: Column, day: Column) -> Column:
        return F.make_date(year, F.month(day), F.day(day))

    calendar = F.expr(
        f"sequence(DATE'{_FIRST_LEAP_YEAR}-01-01', DATE'{_FIRST_LEAP_YEAR}-12-31')"
    )
    leap_years = F.expr(f"sequence({_FIRST_LEAP_YEAR}, {_LAST_YEAR}, 4)")
    all_years = F.expr(f"sequence({_FIRST_YEAR}, {_LAST_YEAR})")
    years = F.when(is_leap_day(date), leap_years).otherwise(all_years)

    def permute_within(days: Column) -> Column:
        day_index = F.array_position(days, with_year(F.lit(_FIRST_LEAP_YEAR), date)) - 1
        year_index = F.array_position(years, F.year(date)) - 1
        permuted = permute(
            F.array(day_index, year_index), F.array(F.size(days), F.size(years))
        )
        return bind(
            permuted, lambda indices: with_year(years[indices[1]], days[indices[0]])
        )

    return bind(
        F.filter(calendar, lambda day: get_format_flags(day) == get_format_flags(date)),
        permute_within,
    )


def _permute_in_ranges(
    lower_bounds: Column, values: Column, radices: Column, permute: Feistel
) -> Column:
    """Permute values, keeping each within its own range ``[lower_bound, lower_bound + radix)``."""
    permuted = permute(
        F.zip_with(values, lower_bounds, lambda value, low: value - low), radices
    )
    return F.zip_with(permuted, lower_bounds, lambda value, low: value + low)


# PII detection patterns. If several match at the same position, the first takes precedence.
_EMAIL_PATTERNS = (
    r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,63}",
)
_IBAN_PATTERNS = (
    r"[A-Z]{2}\d\d[A-Z\d]{11,30}",
    r"[A-Z]{2}\d\d [A-Z\d]{4}(?: \d{4}){1,6}(?: \d{1,3})?",
)
_CARD_PATTERNS = (
    r"\d{13,19}",
    _NO_YEAR + r"\d{4}(?:[ -]\d{4}){3}",
    r"\d{4}[ -]\d{6}[ -]\d{4,5}",
)
_PHONE_PATTERNS = (
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
    r"\+1(?:[ .()-]{0,2}\d){10}",
    r"\+[2-9](?:\d{7,14}|(?:[ .()-]{0,2}\d){7,14}(?![-/]\d))",
)
_DATE_PATTERNS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "MMMM d, yyyy": rf"{_MONTH} [1-9]\d?, \d{{4}}",
    "d MMMM yyyy": rf"[1-9]\d? {_MONTH} \d{{4}}",
}
_AMBIGUOUS_DATE_PATTERNS = {
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "M/d/yyyy": r"[1-9]\d?/[1-9]\d?/\d{4}",
    "d/M/yyyy": r"[1-9]\d/[1-9]/\d{4}",
    "d.M.yyyy": r"[1-9]\d?\.[1-9]\d?\.\d{4}",
}

# In priority order: a value is rewritten by the first format it is valid for.
PII_FORMATS = (
    PiiFormat("email", _EMAIL_PATTERNS, _rewrite_email),
    PiiFormat("iban", _IBAN_PATTERNS, _rewrite_iban),
    PiiFormat("card", _CARD_PATTERNS, _rewrite_card),
    PiiFormat("phone", _PHONE_PATTERNS, _rewrite_phone),
    PiiFormat("social_security", (r"\d{3}-\d\d-\d{4}",), _rewrite_ssn),
    PiiFormat("ip_address", (r"\d{1,3}(?:\.\d{1,3}){3}",), _rewrite_ip_address),
    PiiFormat(
        "date",
        _DATE_PATTERNS.values(),
        partial(_rewrite_date, _DATE_PATTERNS, _permute_date),
    ),
    PiiFormat(
        "date",
        _AMBIGUOUS_DATE_PATTERNS.values(),
        partial(
            _rewrite_date, _AMBIGUOUS_DATE_PATTERNS, _permute_date_preserving_format
        ),
    ),
)
