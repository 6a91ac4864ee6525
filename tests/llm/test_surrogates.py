"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import hmac
import ipaddress
import re

import pytest
from pyspark.sql import functions as F

from straphanger.llm import queries, surrogates
from straphanger.llm.entities import GIVEN_NAMES
from straphanger.llm.surrogates import pseudonymise_pii
from tests.compare import read_table_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_by_doc_id,
    documents,
    create_edge_case_documents,
)

KEY = "a key for the tests"

TEXTS = {
    "email": "𝔴 Jo.Ñu7@mail.example.org, JO.ÑU7@MAIL.EXAMPLE.ORG; other@mail.example.org.",
    "phone": "+1 (212) 555-0147 or 212.555.0147 or +44 20 7946 0958",
    "card": "4111 1111 1111 1111!! 4111111111111111 4111111111111112",
    "ip": "from 203.0.113.25.",
    "national_id": "078-05-1120",
    "latin": "Anna Whitlock met Mr. John O'Dale-Reed. WHITLOCK left, and Anna wrote.",
    "cyrillic": "Ольга Петрова и Иван Петров",
    "clean": "Whitlock Road, version 1.2.3.4.5, 999.1.1.1, pi 3.4159265358979323, 2024-03-27, a@b",
    "long": f"{LONG_TEXT} {'other@mail.example.org ' * 5000}",
}


@pytest.fixture(scope="module")
def results(spark):
    rows = pseudonymise_pii(documents(spark, TEXTS.values()), KEY).collect()
    return {list(TEXTS)[row.doc_id]: row for row in rows}


def get_surrogates(row):
    return [entry.surrogate for entry in row.replaced]


def to_character_classes(text):
    classes = {"9": str.isdigit, "A": str.isupper, "a": str.islower}
    return "".join(
        next((symbol for symbol in classes if classes[symbol](char)), char)
        for char in text
    )


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def test_reported_replacements_reproduce_output_text(results):
    for name, text in TEXTS.items():
        parts, offset = [], 0
        for start, end, _, surrogate in results[name].replaced:
            assert text[start:end].lower() != surrogate.lower()
            parts += text[offset:start], surrogate
            offset = end
        assert "".join(parts) + text[offset:] == results[name].text
    assert results["clean"].replaced == []


@pytest.mark.parametrize("kind", ["email", "phone", "card", "ip", "national_id"])
def test_surrogates_preserve_entity_kind_and_format(results, kind):
    assert {entry.kind for entry in results[kind].replaced} == {kind}
    assert to_character_classes(results[kind].text) == to_character_classes(TEXTS[kind])


def test_surrogates_are_consistent_across_formats_and_documents(results):
    mixed_case, uppercase, other = get_surrogates(results["email"])
    assert (
        mixed_case.upper() == uppercase
        and mixed_case.split("@")[1] == other.split("@")[1]
    )
    assert get_surrogates(results["long"]) == [other] * 5000
    us_full, us_local, uk_full = (
        re.sub(r"\D", "", phone) for phone in get_surrogates(results["phone"])
    )
    assert us_full == f"1{us_local}" and uk_full.startswith("44")


def test_card_and_ip_surrogates_preserve_validity(results):
    spaced, valid, invalid = get_surrogates(results["card"])
    assert (
        spaced.replace(" ", "") == valid
        and passes_luhn(valid)
        and not passes_luhn(invalid)
    )
    assert ipaddress.ip_address(*get_surrogates(results["ip"]))


def test_name_surrogates_preserve_gender_and_script_and_match_later_mentions(results):
    female_name, surname, male_name, _, _, uppercase_surname, repeated_name = (
        get_surrogates(results["latin"])
    )
    assert (
        female_name in GIVEN_NAMES["latin", "female"]
        and male_name in GIVEN_NAMES["latin", "male"]
    )
    assert (uppercase_surname, repeated_name) == (surname.upper(), female_name)
    female_name, female_surname, male_name, male_surname = get_surrogates(
        results["cyrillic"]
    )
    assert (
        female_name in GIVEN_NAMES["cyrillic", "female"]
        and male_name in GIVEN_NAMES["cyrillic", "male"]
    )
    assert re.fullmatch(
        "[А-Я][а-я]+ова [А-Я][а-я]+ов", f"{female_surname} {male_surname}"
    )


def test_surrogates_do_not_collide_in_small_value_space(spark):
    addresses = [
        f"{n // 100}.{n // 10 % 10}.{n % 10}.{m}" for n in range(1000) for m in (1, 2)
    ]
    texts = set(
        collect_by_doc_id(
            pseudonymise_pii(documents(spark, addresses), KEY), "text"
        ).values()
    )
    assert len(texts) == len(addresses) and texts.isdisjoint(addresses)
    assert all(map(ipaddress.ip_address, texts))


def test_surrogates_are_deterministic_per_key_with_duplicate_or_null_ids(
    spark, results
):
    docs = documents(
        spark, [(1, TEXTS["card"])] * 2 + [(None, TEXTS["card"]), (1, TEXTS["ip"])]
    )
    same_key_rows, other_key_rows = (
        pseudonymise_pii(docs, key).collect() for key in (KEY, "another")
    )
    expected = [results["card"].text] * 3 + [results["ip"].text]
    assert sorted(row.text for row in same_key_rows) == sorted(expected)
    assert {row.text for row in other_key_rows}.isdisjoint(expected)


def test_hmac_sha256_matches_standard_library(spark):
    (actual,) = spark.range(1).select(surrogates._hmac_sha256(KEY, F.lit("é"))).first()
    assert (
        actual
        == hmac.digest(
            hashlib.sha256(KEY.encode()).digest(), "é".encode(), "sha256"
        ).hex()
    )


def test_edge_case_rows_are_unchanged(spark):
    rows = pseudonymise_pii(
        create_edge_case_documents(spark, "replaced", "kind"), KEY
    ).collect()
    assert_extra_columns_preserved(rows)
    assert all(
        (row.doc_id, row.text) in EDGE_CASE_ROWS and row.replaced == [] for row in rows
    )
    assert pseudonymise_pii(documents(spark, []), KEY).collect() == []


def test_query_replaces_pii_and_preserves_other_text(spark, data_dir):
    pii_pattern = r"[\w.]+@[\w.]+\w|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    results = collect_by_doc_id(queries.pseudonymise_texts(spark, data_dir), "text")
    for row in read_table_rows(data_dir, "documents"):
        before, after = row["text"], results[row["doc_id"]]
        assert not any(value in after for value in re.findall(pii_pattern, before))
        assert re.sub(pii_pattern, "", before) == re.sub(pii_pattern, "", after)
