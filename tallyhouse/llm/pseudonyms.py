"""Format-preserving pseudonymization of PII in text, using only Spark SQL expressions.

A single regex extracts candidates. Each is validated (checksum, number ranges, calendar) and then
permuted within the valid values of its format by a keyed Feistel network. The mapping is
deterministic across documents and runs, regardless of punctuation, and distinct values never
collide. It requires no lookup table and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from tallyhouse.llm.feistel import FeistelCipher, let, find_enclosing_range

# Inclusive ASCII code ranges.
DIGITS = (48, 57)
UPPER_CASE = (65, 90)
LOWER_CASE = (97, 122)
ZERO_OR_ONE, TWO_TO_NINE = (48, 49), (50, 57)

# Valid area, group and serial number ranges for a US Social Security number.
SSN_RANGES = [[(1, 665), (667, 899)], [(1, 99)], [(1, 9999)]]
OCTET_RANGES = [(0, 9), (10, 99), (100, 255)]

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL",
    29: "BR|EG|QA|UA",
    30: "JO|KW|MU",
    31: "MT",
}
IBAN_PATTERN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
CARD_PATTERN = (
    r"(?:2[2-7]|[3-6]\d)\d\d(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
)

# The years 1900 to 2099 have exactly 17 x 4297 days.
FIRST_DAY = "1900-01-01"
DAY_ROWS = 17
DAY_COLUMNS = 4297

MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Spark date formats and the regexes that detect them; the first match takes precedence.
DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}",
    "MM/dd/yyyy": r"(?:0\d|1[0-2])/\d\d/\d{4}",
    "M/d/yyyy": r"(?:0?\d|1[0-2])/\d\d?/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "MMMM d, yyyy": rf"{MONTH_PATTERN} \d\d?, \d{{4}}",
    "d MMMM yyyy": rf"\d\d? {MONTH_PATTERN} \d{{4}}",
}
# A day-first pseudonym could be parsed back as month-first, giving a different date.
OUTPUT_DATE_FORMATS = {"dd/MM/yyyy": "MM/dd/yyyy"}

EMAIL_LOCAL_CHAR_PATTERN = r"[\p{L}\d._%+-]"
OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# A match cannot start or end inside a word or a decimal, but a date may have a time suffix.
START = r"(?<![A-Za-z\d])(?<!\d\.)"
END = r"(?:(?![A-Za-z\d]|\.\d)|(?=T\d\d:))"


class PiiType(NamedTuple):
    """A PII type's regex and its pseudonymization function, which returns null if invalid."""

    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _strip_non_alphanumeric(value: Column) -> Column:
    return regexp_replace(value, "[^A-Za-z0-9]", "")


def _to_char_codes(value: Column) -> Column:
    return transform(regexp_extract_all(value, lit("."), 0), lambda c: F.ascii(c))


def _from_char_codes(codes: Column) -> Column:
    return array_join(transform(codes, lambda code: char(code)), "")


def _restore_punctuation(stripped: Column, template: Column) -> Column:
    """Replace the letters and digits of ``template`` with those of ``stripped``, in order."""
    characters = regexp_extract_all(stripped, lit("."), 0)
    return _interleave(split(template, "[A-Za-z0-9]"), characters)


def _interleave(separators: Column, values: Column) -> Column:
    return array_join(
        zip_with(separators, values, lambda sep, x: concat_ws("", sep, x)), ""
    )


def _permute_alphanumeric(
    stripped: Column, cipher: FeistelCipher, tweak: str
) -> Column:
    """Permute a value, preserving each character's class: digit, uppercase or lowercase."""
    char_classes = (DIGITS, UPPER_CASE, LOWER_CASE)
    return _from_char_codes(
        cipher.permute(
            _to_char_codes(stripped),
            lambda c, _: find_enclosing_range(c, *char_classes),
            tweak,
        )
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute everything before the top-level domain case-insensitively, then restore its case."""
    without_tld = regexp_replace(value, r"\.[^.]+$", "")
    cased_codes = zip_with(
        _to_char_codes(_strip_non_alphanumeric(without_tld)),
        _to_char_codes(
            _permute_alphanumeric(
                lower(_strip_non_alphanumeric(without_tld)), cipher, "email"
            )
        ),
        lambda old, new: when(
            old.between(*UPPER_CASE), new - ord("a") + ord("A")
        ).otherwise(new),
    )
    return concat_ws(
        ".",
        _restore_punctuation(_from_char_codes(cased_codes), without_tld),
        substring_index(value, ".", -1),
    )


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the account, keep the country and recompute the check digits (ISO 7064, mod 97)."""
    stripped = _strip_non_alphanumeric(value)
    country = left(value, lit(2))

    def build_iban(account: Column) -> Column:
        remainder = aggregate(
            _to_char_codes(concat(account, country, lit("00"))),
            lit(0),
            lambda acc, code: when(
                code <= ord("9"), acc * 10 + code - ord("0")
            ).otherwise(acc * 100 + code - ord("A") + 10)
            % 97,
        )
        return format_string("%s%02d%s", country, 98 - remainder, account)

    account = substr(stripped, lit(5))
    pseudonym = let(_permute_alphanumeric(account, cipher, "iban"), build_iban)
    return when(build_iban(account) == stripped, _restore_punctuation(pseudonym, value))


def _with_luhn_digit(digits: Column) -> Column:
    def compute_luhn_term(code: Column, position: Column) -> Column:
        weighted = (code - ord("0")) * (2 - position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(reverse(_to_char_codes(digits)), compute_luhn_term)
    negated_sum = aggregate(terms, lit(0), lambda acc, term: acc - term)
    return concat(digits, pmod(negated_sum, 10).cast("string"))


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the account, keep the two-digit network prefix and recompute the Luhn digit."""
    stripped = _strip_non_alphanumeric(value)
    network_prefix = left(value, lit(2))
    account = substr(stripped, lit(3), F.length(stripped) - 3)
    pseudonym = let(
        concat(network_prefix, _permute_alphanumeric(account, cipher, "card")),
        _with_luhn_digit,
    )
    is_valid = _with_luhn_digit(concat(network_prefix, account)) == stripped
    return when(is_valid, _restore_punctuation(pseudonym, value))


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    def get_range(number: Column, position: Column) -> Column:
        return array(*(find_enclosing_range(number, *ranges) for ranges in SSN_RANGES))[
            position
        ]

    numbers = cipher.permute(split(value, "-"), get_range, "ssn")
    return let(numbers, lambda n: format_string("%03d-%02d-%04d", n[0], n[1], n[2]))


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.")
    permuted = cipher.permute(
        octets, lambda octet, _: find_enclosing_range(octet, *OCTET_RANGES), "ip"
    )
    return array_join(permuted.cast("array<string>"), ".")


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a number, keeping its country code if North American, else its first two digits."""
    digits = _strip_non_alphanumeric(value)
    prefix_length = when(value.rlike(r"^\+[2-9]"), 2).otherwise(F.length(digits) - 10)

    def get_range(code: Column, position: Column) -> Column:
        leading_range = find_enclosing_range(code, ZERO_OR_ONE, TWO_TO_NINE)
        return when(position.isin(0, 3), leading_range).otherwise(
            find_enclosing_range(code, DIGITS)
        )

    national_codes = cipher.permute(
        _to_char_codes(substr(digits, prefix_length + 1)), get_range, "phone"
    )
    return _restore_punctuation(
        concat(left(digits, prefix_length), _from_char_codes(national_codes)), value
    )


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    def dispatch_by_format(convert: Callable[[str], Column]) -> Column:
        return _dispatch_by_pattern(
            value, {pattern: convert(fmt) for fmt, pattern in DATE_FORMATS.items()}
        )

    def get_range(number: Column, position: Column) -> Column:
        return array(lit([0, DAY_ROWS]), lit([0, DAY_COLUMNS]))[position]

    def permute_day(day_offset: Column) -> Column:
        grid_cell = array(floor(day_offset / DAY_COLUMNS), day_offset % DAY_COLUMNS)
        permuted_offset = let(
            cipher.permute(grid_cell, get_range, "date"),
            lambda cell: cell[0] * DAY_COLUMNS + cell[1],
        )
        return when(
            day_offset.between(0, DAY_ROWS * DAY_COLUMNS - 1),
            date_add(first_day, permuted_offset),
        )

    first_day = lit(FIRST_DAY).cast("date")
    day_offset = datediff(
        dispatch_by_format(lambda fmt: try_to_date(value, fmt)), first_day
    )
    return let(
        let(day_offset, permute_day),
        lambda day: dispatch_by_format(
            lambda fmt: date_format(day, OUTPUT_DATE_FORMATS.get(fmt, fmt))
        ),
    )


PII_TYPES = {
    "email": PiiType(
        rf"(?<!{EMAIL_LOCAL_CHAR_PATTERN}){EMAIL_LOCAL_CHAR_PATTERN}++@(?:[\p{{L}}\d-]++\.){{1,12}}[A-Za-z]{{2,}}",
        _pseudonymize_email,
    ),
    "iban": PiiType(rf"(?=[A-Z]{{2}}\d)(?:{IBAN_PATTERN})", _pseudonymize_iban),
    "card": PiiType(CARD_PATTERN, _pseudonymize_card),
    "ssn": PiiType(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymize_ssn),
    "ip_address": PiiType(
        rf"{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}", _pseudonymize_ip_address
    ),
    "date": PiiType("|".join(DATE_FORMATS.values()), _pseudonymize_date),
    "phone": PiiType(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
        r"|\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}"
        r"|\+[2-9](?:[ .-]?(?:\(\d{1,4}\)|\d)){7,14}",
        _pseudonymize_phone,
    ),
}
PII_CANDIDATE_PATTERN = (
    f"{START}(?:{'|'.join(pii_type.pattern for pii_type in PII_TYPES.values())}){END}"
)


def _dispatch_by_pattern(
    value: Column, results_by_pattern: dict[str, Column]
) -> Column:
    """Return the result for the first pattern that fully matches ``value``."""
    first, *rest = (
        (value.rlike(f"^(?:{pattern})$"), result)
        for pattern, result in results_by_pattern.items()
    )
    return reduce(lambda acc, branch: acc.when(*branch), rest, when(*first))


def _replace_pii(text: Column | str, cipher: FeistelCipher) -> Column:
    text = col(text) if isinstance(text, str) else text

    def pseudonymize_candidate(value: Column) -> Column:
        return _dispatch_by_pattern(
            value,
            {
                pii_type.pattern: struct(
                    lit(name).alias("kind"),
                    pii_type.pseudonym(value, cipher).alias("value"),
                    value.alias("found"),
                )
                for name, pii_type in PII_TYPES.items()
            },
        )

    def apply_replacements(candidates: Column) -> Column:
        output_values = transform(
            candidates,
            lambda candidate: coalesce(candidate["value"], candidate["found"]),
        )
        valid_candidates = F.filter(
            candidates, lambda candidate: candidate["value"].isNotNull()
        )
        replaced_text = when(
            size(valid_candidates) > 0,
            _interleave(split(text, PII_CANDIDATE_PATTERN), output_values),
        )
        return struct(
            coalesce(replaced_text, text).alias("text"),
            transform(
                valid_candidates, lambda candidate: candidate.dropFields("found")
            ).alias("replacements"),
        )

    # Skip the full regex scan for text with no digit or @, which covers most prose.
    text_to_scan = when(text.rlike("[0-9@]"), text).otherwise("")
    return let(
        transform(
            regexp_extract_all(text_to_scan, lit(PII_CANDIDATE_PATTERN), 0),
            pseudonymize_candidate,
        ),
        apply_replacements,
    )


def pseudonymize(text: Column | str, secret: str) -> Column:
    """Return a struct of the pseudonymized ``text`` and its ``replacements``.

    Each replacement has a ``kind`` and its new ``value``. Covers email addresses, IBANs, card
    numbers, US Social Security numbers, IPv4 addresses, phone numbers, and dates from 1900 to
    2099. Ambiguous slash-separated dates are parsed as month-first.

    Candidates that fail validation and non-ASCII letters are left unchanged. Null and empty texts
    are returned as is, with no replacements; long texts are scanned in full. As with any
    permutation, a value may map to itself: for a date, the probability is 1 in 73,049.

    Keys derived from ``secret`` appear in query plans, so protect event logs like the secret.
    """
    return _replace_pii(text, FeistelCipher(secret))


def restore(text: Column | str, secret: str) -> Column:
    """Reverse ``pseudonymize``.

    Dates are restored to the same day, but their format may change: they may gain leading zeros,
    and slash-separated dates have the month before the day.
    """
    return _replace_pii(text, FeistelCipher(secret, inverse=True))["text"]
