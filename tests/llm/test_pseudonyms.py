"""Tests for format-preserving pseudonymization. All names, numbers and secrets are synthetic."""

import ipaddress
import re
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import array, col, floor

from tallyhouse.llm.feistel import FeistelCipher, find_enclosing_range
from tallyhouse.llm.pseudonyms import pseudonymize, restore
from tests.llm.support import EDGE_CASE_TEXTS, apply_to_texts, make_documents_df, prose
from tests.support import collect_tuples

SECRET = "made-up secret"

PII_VALUES_BY_TYPE = {
    "email": ["ann.lee42@mail7.example.com", "Bo_K+tag@Example.ORG", "zoë@example.net"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "card": ["4111111111111111", "5500 0000 0000 0004", "3400-000000-00009"],
    "ssn": ["123-45-6789", "700-01-0001"],
    "ip_address": ["192.0.2.17", "10.200.30.255"],
    "phone": ["+1 (988) 555-2485", "415-555-0123", "+14155550123", "+44 20 7946 0958"],
    "date": ["2024-02-29", "1900/01/01", "31.12.2099", "07/04/1976"],
}
ALL_PII_VALUES = [value for values in PII_VALUES_BY_TYPE.values() for value in values]


def pseudonymize_texts(spark, texts, secret=SECRET):
    return apply_to_texts(spark, partial(pseudonymize, secret=secret), texts)


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def is_valid(pii_type: str, value: str) -> bool:
    normalized = re.sub("[ -]", "", value)
    if pii_type == "card":
        weighted = (
            int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(normalized))
        )
        return sum(sum(divmod(term, 10)) for term in weighted) % 10 == 0
    if pii_type == "iban":
        return (
            int("".join(str(int(c, 36)) for c in normalized[4:] + normalized[:4])) % 97
            == 1
        )
    if pii_type == "ssn":
        return all(map(int, value.split("-"))) and value < "9" and value[:3] != "666"
    return pii_type != "ip_address" or bool(ipaddress.ip_address(value))


def test_pseudonyms_are_valid_and_preserve_format(spark):
    results = pseudonymize_texts(
        spark, [f"Ask ({value}), or {value}." for value in ALL_PII_VALUES]
    )
    pii_types = [
        pii_type for pii_type, values in PII_VALUES_BY_TYPE.items() for _ in values
    ]
    for pii_type, value, result in zip(pii_types, ALL_PII_VALUES, results):
        pseudonym = result.replacements[0].value
        assert result == (
            f"Ask ({pseudonym}), or {pseudonym}.",
            [(pii_type, pseudonym)] * 2,
        )
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and is_valid(pii_type, pseudonym)
        )


def test_pseudonyms_are_consistent_across_formats(spark):
    pairs = [
        ("4111 1111 1111 1111", "4111111111111111"),
        ("+1 (415) 555-0123", "415.555.0123"),
        ("Ann@Example.com", "ann@example.com"),
    ]
    pseudonyms = [
        row.text
        for row in pseudonymize_texts(
            spark, [value for pair in pairs for value in pair]
        )
    ]
    normalized = [re.sub(r"\W", "", text.lower())[-10:] for text in pseudonyms]
    assert normalized[::2] == normalized[1::2]


def test_date_pseudonyms_are_consistent_across_formats(spark):
    date_formats = {
        "2021-03-05": "%Y-%m-%d",
        "5.3.2021": "%d.%m.%Y",
        "3/5/2021": "%m/%d/%Y",
        "March 5, 2021": "%B %d, %Y",
        "5 March 2021": "%d %B %Y",
        "2021-03-05T00:00": "%Y-%m-%dT%H:%M",
    }
    results = pseudonymize_texts(spark, date_formats)
    (day,) = {
        datetime.strptime(row.text, fmt).date()
        for row, fmt in zip(results, date_formats.values())
    }
    assert day != date(2021, 3, 5) and 1900 <= day.year <= 2099


def test_different_secrets_produce_different_pseudonyms(spark):
    results, other_results = (
        pseudonymize_texts(spark, ALL_PII_VALUES, secret)
        for secret in (SECRET, "another")
    )
    assert not {row.text for row in results} & {row.text for row in other_results}


def test_near_matches_and_texts_without_pii_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "4111111111111112 fails its checksum, and so does GB83 WEST 1234 5698 7654 32",
        "2023-02-29, 1899-12-31, 2024-13-01 and 45/45/2020 are no dates",
        "000-12-3456, 666-12-3456, 1.2.3.4.5, 300.1.1.1, 3.14159265358979, version 4.0.",
        "@handle and name@host, 1 000 000 000",
        "a" * 200_000 + "@" + "1" * 200_000,
    ]
    assert pseudonymize_texts(spark, texts) == [(text, []) for text in texts]


def test_round_trips_adjacent_pii_and_pii_at_end_of_long_text(spark):
    texts = [
        ", ".join(ALL_PII_VALUES),
        f"{prose(0, 100_000)} {PII_VALUES_BY_TYPE['card'][0]}",
        None,
        "",
    ]
    texts.append("+1 (269) 555-3296 4111111111111111 192.0.2.17 ann@example.com")
    texts.append(
        "in 2024 4111 1111 1111 1111, AB12 4111111111111111, BE68539007547034 EUR 100"
    )
    pseudonymized = pseudonymize_texts(spark, texts)
    assert [len(row.replacements) for row in pseudonymized] == [
        len(ALL_PII_VALUES),
        1,
        0,
        0,
        4,
        3,
    ]
    assert (
        apply_to_texts(
            spark, partial(restore, secret=SECRET), [row.text for row in pseudonymized]
        )
        == texts
    )


def test_day_first_dates_are_restored_to_same_calendar_date(spark):
    pseudonymized = pseudonymize_texts(
        spark, [f"{day}/12/2020" for day in range(13, 32)]
    )
    restored = apply_to_texts(
        spark, partial(restore, secret=SECRET), [row.text for row in pseudonymized]
    )
    assert restored == [f"12/{day}/2020" for day in range(13, 32)]


def test_feistel_cipher_is_invertible_permutation(spark):
    def get_digit_range(value, _position):
        return find_enclosing_range(value, (0, 6), (7, 9))

    digits = array(*(floor(col("id") / 10**n) % 10 for n in range(3))).alias("digits")
    df = spark.range(1000).select(digits)
    df = df.withColumn(
        "there", FeistelCipher(SECRET).permute(col("digits"), get_digit_range, "test")
    )
    restored_col = FeistelCipher(SECRET, inverse=True).permute(
        col("there"), get_digit_range, "test"
    )
    originals, permuted, restored = zip(
        *collect_tuples(df.withColumn("back", restored_col))
    )
    assert restored == originals and sorted(permuted) == sorted(originals)
    assert sum(old == new for old, new in zip(originals, permuted)) < 25


def test_query_plan_has_no_python_udf_or_shuffle(spark, capsys):
    spark.range(3).select(pseudonymize(col("id").cast("string"), SECRET)).explain()
    assert not re.search(f"Python|Arrow|Exchange|{SECRET}", capsys.readouterr().out)
    assert (
        make_documents_df(spark, []).select(pseudonymize("text", SECRET)).collect()
        == []
    )
    with pytest.raises(ValueError):
        pseudonymize("text", "")
