"""Tests for format-preserving pseudonymization. All keys, numbers and addresses are synthetic."""

import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest
from pyspark.sql import functions as F

from logloom.llm import queries
from logloom.llm.feistel import Feistel
from logloom.llm.pseudonyms import pseudonymize, restore
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    edge_case_documents,
    with_clashing_columns,
)

KEY = "test key"
CARDS = (
    "4111111111111111",
    "4111 1111 1111 1111",
    "4111-1111-1111-1111",
    "3782 822463 10005",
)
PHONES = (
    "+1 (415) 555-0132",
    "415-555-0132",
    "+14155550132",
    "+44 (20) 7946 0958",
    "+4930901820",
)
DATES = (
    "2024-02-29",
    "29.02.2024",
    "02/29/2024",
    "February 29, 2024",
    "29 February 2024",
)
IP_ADDRESSES = ("192.0.2.255", "10.20.30.40")
IBANS = (
    "DE89370400440532013000",
    "DE89 3704 0044 0532 0130 00",
    "GB82 WEST 1234 5698 7654 32",
)
EMAILS = ("ann.42@mail7.example.com", "ANN.42@MAIL7.EXAMPLE.COM", "zoë+x@example.org")
OTHER_PII = ("667-45-6789", "899-99-9999", "1900-01-01", "2099-12-31", "2099/12/31")
LOOSE_DATES = (
    "25/04/1990",
    "25/4/1990",
    "4/25/1990",
    "25.4.1990",
    "3/4/2020",
    "31/12/2099",
)
VALID_PII = (
    *CARDS,
    *PHONES,
    *DATES,
    *LOOSE_DATES,
    *IP_ADDRESSES,
    *IBANS,
    *EMAILS,
    *OTHER_PII,
)
INVALID_PII = (
    *(
        "4111111111111112",
        "a4111111111111111",
        "0.4111111111111111",
        "41111111111111110000000",
    ),
    *("2023-02-29", "1899-12-31", "31.04.2020", "13/13/2020", "February 30, 2020"),
    *("29/2/1900", "31/04/2020", "25/12/2100", "1/2/1899", "0/5/2020", "10.1.2.2020"),
    *(
        "256.1.1.1",
        "1.2.3.4.5",
        "01.2.3.4",
        "666-45-6789",
        "123-00-6789",
        "900-11-1111",
    ),
    *("DE88370400440532013000", "version 4.0.", "@home", "a@b", "+1 234", "1234567"),
)


def digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def pseudonymize_texts(spark, texts, key=KEY):
    rows = pseudonymize(make_documents_df(spark, enumerate(texts)), key).collect()
    return {texts[row.doc_id]: row.text for row in rows}


@pytest.fixture(scope="module")
def pseudonym(spark):
    return pseudonymize_texts(spark, VALID_PII + INVALID_PII)


def test_feistel_network_is_an_invertible_permutation(spark):
    symbols = F.expr("array(id % 7, id DIV 7 % 3, id DIV 21)")
    radices = F.lit([7, 3, 11])
    encrypt = Feistel(KEY, "x")
    decrypt = Feistel(KEY, "x", inverse=True)
    encrypted = spark.range(231).withColumns(
        {"old": symbols, "new": encrypt(symbols, radices)}
    )
    rows = encrypted.withColumn("back", decrypt(F.col("new"), radices)).collect()
    assert sorted(row.new for row in rows) == sorted(row.old for row in rows)
    assert all(row.back == row.old for row in rows)
    assert sum(row.new == row.old for row in rows) < 6


def test_replaces_only_valid_pii_and_preserves_format(pseudonym):
    assert [value for value in VALID_PII if pseudonym[value] == value] == []
    assert [value for value in INVALID_PII if pseudonym[value] != value] == []
    assert all(
        shape(pseudonym[v]) == shape(v) for v in VALID_PII if "February" not in v
    )


def test_pseudonyms_are_valid(pseudonym):
    for card in CARDS:
        luhn_terms = (
            int(d) * (1 + n % 2)
            for n, d in enumerate(reversed(digits(pseudonym[card])))
        )
        assert sum(sum(divmod(d, 10)) for d in luhn_terms) % 10 == 0
    for iban in (pseudonym[value].replace(" ", "") for value in IBANS):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert all(ip_address(pseudonym[address]) for address in IP_ADDRESSES)
    assert 1900 <= date.fromisoformat(pseudonym["1900-01-01"]).year <= 2099


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    assert len({digits(pseudonym[card]) for card in CARDS[:3]}) == 1
    assert len({digits(pseudonym[phone])[-10:] for phone in PHONES[:3]}) == 1
    assert len({digits(pseudonym[iban]) for iban in IBANS[:2]}) == 1
    assert len({pseudonym[email].lower() for email in EMAILS[:2]}) == 1
    formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y")
    assert (
        len({datetime.strptime(pseudonym[d], fmt) for d, fmt in zip(DATES, formats)})
        == 1
    )


def test_detects_adjacent_values_and_pseudonyms_depend_on_key(spark, pseudonym):
    separators = (" ", "\n", "$$$ ", ", and ", ". ")
    texts = [sep.join(VALID_PII) for sep in separators] + ["2024-02-29T10:00"]
    expected = [sep.join(pseudonym[value] for value in VALID_PII) for sep in separators]
    actual = pseudonymize_texts(spark, texts)
    assert [actual[text] for text in texts] == [
        *expected,
        pseudonym["2024-02-29"] + "T10:00",
    ]
    assert (
        not pseudonymize_texts(spark, VALID_PII, "another key").items()
        & pseudonym.items()
    )


def test_phone_match_does_not_consume_next_value(spark, pseudonym):
    pairs = [
        (phone, value)
        for phone in PHONES
        for value in (*DATES[:3], *IP_ADDRESSES, CARDS[0])
    ]
    assert pseudonymize_texts(spark, [" ".join(pair) for pair in pairs]) == {
        f"{phone} {value}": f"{pseudonym[phone]} {pseudonym[value]}"
        for phone, value in pairs
    }


def test_detects_pii_next_to_expiry_year_or_phone_extension(spark, pseudonym):
    cases = {
        "12/2027 {}": CARDS[1],
        "1999 {}": CARDS[2],
        "{} 2027": CARDS[1],
        "{}x12": PHONES[1],
    }
    expected = {
        text.format(value): text.format(pseudonym[value])
        for text, value in cases.items()
    }
    assert pseudonymize_texts(spark, list(expected)) == expected


def test_full_year_of_dates_round_trips_in_each_numeric_format(spark, pseudonym):
    days = [date(1996, 1, 1) + timedelta(n) for n in range(366)]
    formats = ("{d:02}/{m:02}/1996", "{d}/{m}/1996", "{m}/{d}/1996", "{d}.{m}.1996")
    values = sorted(
        {fmt.format(d=day.day, m=day.month) for day in days for fmt in formats}
    )
    pseudonymized = pseudonymize_texts(spark, values)
    assert sum(pseudonymized[value] == value for value in values) < 5

    restored = restore(
        make_documents_df(spark, enumerate(map(pseudonymized.get, values))), KEY
    )
    assert dict(restored.select("doc_id", "text").collect()) == dict(enumerate(values))

    dates_with_formats = zip(
        LOOSE_DATES, ("%d/%m/%Y", "%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y")
    )
    assert (
        len(
            {
                datetime.strptime(pseudonym[value], fmt)
                for value, fmt in dates_with_formats
            }
        )
        == 1
    )


@pytest.mark.parametrize("rows", [edge_case_documents(), []])
def test_documents_without_pii_are_unchanged(spark, rows):
    docs = with_clashing_columns(make_documents_df(spark, rows), "value")
    assert collect_multiset(pseudonymize(docs, KEY)) == collect_multiset(docs)


def test_restore_recovers_all_original_texts(spark, data_root, at):
    data_dir = f"{data_root}/sf0.01"
    synthetic_docs = make_documents_df(
        spark, [(-1, " ".join(VALID_PII + INVALID_PII) * 20)]
    ).drop("source")
    result = queries.pseudonymized_documents(spark, data_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan

    result.unionByName(
        pseudonymize(synthetic_docs, queries.DEMO_KEY), True
    ).write.parquet(at("hidden"))
    pseudonymized = spark.read.parquet(at("hidden"))
    originals = queries.read_table(spark, data_dir, "documents")[
        "doc_id", "text"
    ].union(synthetic_docs)
    assert pseudonymized.filter("changed").count() > 10
    assert collect_multiset(
        restore(pseudonymized, queries.DEMO_KEY), "doc_id", "text"
    ) == collect_multiset(originals)
