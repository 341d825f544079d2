"""Tests for PII pseudonymization. All names, addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import ipaddress
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.person_names import GIVEN_NAMES
from tillhouse.llm.pii import pseudonymize_pii

pytestmark = pytest.mark.usefixtures("without_python")

KEY = "a key for tests"
IDENTIFIERS = {
    "jo.quill7@mail.example.org": "email",
    "почта@пример.example": "email",
    "203.0.113.9": "ipv4",
    "2001:db8:0:1:a:b:c:d": "ipv6",
    "2001:db8::ff00:42": "ipv6",
    "DE89 3704 0044 0532 0130 00": "iban",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "987-65-4321": "ssn",
    "+1 (202) 555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "AKIA" + "MADEUP0FOR0TESTS": "secret",
}
STREETS = {
    "221 Old Inkwell Street": r"[1-9]\d\d [A-Z][a-z]+ Street",
    "7, rue de la Plume": r"[1-9], rue de la [A-Z][a-z]+",
    "Federstraße 12": r"[A-Z][a-z]+straße [1-9]\d",
    "Calle del Tintero, 48": r"Calle del [A-Z][a-z]+, [1-9]\d",
}
NON_PII_TEXT = (
    "Version 1.2.3.4.5 of 2031-04-05, 300.1.2.3, order 4111111111111112, DE00370400440532013000,"
    " key: value. Mary had a Lamb, 2 Streets away from Inkwell Street and the Federstraße."
)
CASES = {
    **{value: f"é ({value}), and." for value in (*IDENTIFIERS, *STREETS)},
    "no house number": "Federstraße 203.0.113.9",
    "assigned": 'token = "0123456789abcdef0123" and PASSWORD: hunter2hunter2',
    "harmless": NON_PII_TEXT,
    "spellings": "+1 (202) 555-0143|202.555.0143|4111-1111-1111-1111|JO.QUILL7@MAIL.EXAMPLE.ORG",
    "people": "Mary Quill met Dr. John Quill-Vane. Later Quill told Mary that John left.",
    "scripts": "Ольга Перова и Иван Перов. Ελένη Πένα και Νίκος Πένας.",
    "alike": "Dr. Quill, Dr. Quills, Dr. Qu and Dr. O'Quill: Quil, Quillson, Qu, Quills, O'Quill, Quill-Report, Quill.",
    "crowd": ", ".join(f"{name} Quill" for name in GIVEN_NAMES["Greek", "male"]),
    "short addresses": " ".join(
        f"{local}@{host}.example" for local in "0123456789" for host in "0123456789"
    ),
    "huge secret": "key=" + "fake7" * 20_000,
    "very long": f"{VERY_LONG_TEXT} 203.0.113.9",
}


def shape(value: str) -> str:
    for pattern, placeholder in (
        (r"\d", "0"),
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
    ):
        value = re.sub(pattern, placeholder, value)
    return value


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def extract_surrogates(row) -> list[str]:
    return [row.text[entity.start : entity.end] for entity in row.entities]


@pytest.fixture(scope="module")
def replaced(spark) -> dict:
    rows = sorted(
        pseudonymize_pii(
            create_documents_df(spark, enumerate(CASES.values())), KEY
        ).collect()
    )
    return dict(zip(CASES, rows, strict=True))


@pytest.mark.parametrize(("value", "kind"), IDENTIFIERS.items())
def test_identifier_surrogate_is_valid_and_preserves_format(replaced, value, kind):
    (surrogate,) = extract_surrogates(replaced[value])
    assert (
        replaced[value].text == f"é ({surrogate}), and."
        and replaced[value].entities[0].kind == kind
    )
    assert surrogate != value and shape(surrogate) == shape(value)
    if kind == "card":
        assert passes_luhn(surrogate) and surrogate[0] == value[0]
    if kind == "iban":
        iban = surrogate.replace(" ", "")
        assert (
            iban[:2] == "DE"
            and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
        )
    if kind.startswith("ip"):
        ipaddress.ip_address(surrogate)


@pytest.mark.parametrize(("value", "pattern"), STREETS.items())
def test_address_surrogate_replaces_street_name_and_preserves_format(
    replaced, value, pattern
):
    (surrogate,) = extract_surrogates(replaced[value])
    assert replaced[value].text == f"é ({surrogate}), and." and re.fullmatch(
        pattern, surrogate
    )
    assert not re.search("Inkwell|Plume|Feder|Tintero", surrogate)


def test_adjacent_identifier_is_not_parsed_as_house_number(replaced):
    assert extract_surrogates(replaced["no house number"]) == extract_surrogates(
        replaced["203.0.113.9"]
    )


def test_replaces_assigned_secrets_and_preserves_non_pii(replaced):
    assert re.fullmatch(
        r'token = "[0-9a-f]{20}" and PASSWORD: \w{14}', replaced["assigned"].text
    )
    assert not re.search("0123456789|hunter", replaced["assigned"].text)
    assert shape(replaced["huge secret"].text) == shape(CASES["huge secret"])
    assert "fake7fake7" not in replaced["huge secret"].text
    assert (replaced["harmless"].text, replaced["harmless"].entities) == (
        NON_PII_TEXT,
        [],
    )


def test_surrogates_are_consistent_across_documents_and_formats(replaced):
    phone, local_phone, card, email = replaced["spellings"].text.split("|")
    assert [phone] == extract_surrogates(replaced["+1 (202) 555-0143"])
    assert re.findall(r"\d+", phone) == ["1", *local_phone.split(".")]
    assert [card.replace("-", " ")] == extract_surrogates(
        replaced["4111 1111 1111 1111"]
    )
    assert (
        email == extract_surrogates(replaced["jo.quill7@mail.example.org"])[0].upper()
    )
    assert (
        replaced["very long"].text
        == f"{VERY_LONG_TEXT} {extract_surrogates(replaced['203.0.113.9'])[0]}"
    )


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    mary, quill, john, vane, *later_mentions = extract_surrogates(replaced["people"])
    expected_text = f"{mary} {quill} met Dr. {john} {vane}. Later {quill} told {mary} that {john} left."
    assert replaced["people"].text == expected_text
    assert (
        mary in GIVEN_NAMES["Latin", "female"] and john in GIVEN_NAMES["Latin", "male"]
    )
    assert len(
        {mary, quill, john, vane} - {"Mary", "John", "Quill"}
    ) == 4 and later_mentions == [quill, mary, john]

    names = extract_surrogates(replaced["scripts"])
    styles = [
        ("Cyrillic", "female"),
        ("Cyrillic", "male"),
        ("Greek", "female"),
        ("Greek", "male"),
    ]
    surname_patterns = [
        "[А-Я][а-я]+[ая]",
        "[А-Я][а-я]+[внй]",
        "[Α-Ω][ά-ώ]+[ηυ]",
        "[Α-Ω][ά-ώ]+ς",
    ]
    for given_name, surname, style, pattern in zip(
        names[::2], names[1::2], styles, surname_patterns, strict=True
    ):
        assert given_name in GIVEN_NAMES[style] and re.fullmatch(pattern, surname)


def test_names_with_shared_prefix_get_distinct_surrogates(replaced):
    quill, quills, qu, o_quill, *_ = extract_surrogates(replaced["alike"])
    assert len({quill, quills, qu, o_quill}) == 4
    assert replaced["alike"].text.endswith(
        f": Quil, Quillson, {qu}, {quills}, {o_quill}, {quill}-Report, {quill}."
    )


@pytest.mark.parametrize("case", ["crowd", "short addresses"])
def test_surrogates_are_unique_and_disjoint_from_originals_when_value_space_is_exhausted(
    replaced, case
):
    originals = re.split(",? ", CASES[case])
    surrogates = extract_surrogates(replaced[case])
    assert (
        len(set(originals))
        == len(set(surrogates))
        == len(set(zip(originals, surrogates, strict=True)))
    )
    assert not set(originals) & set(surrogates)


def test_replaces_all_mentions_in_pii_dense_text(spark):
    result_df = pseudonymize_pii(
        create_documents_df(spark, [(1, "203.0.113.9 é " * 160_000)]), KEY
    )
    ((text, starts),) = collect_sorted_rows(result_df, "text", "entities.start")
    assert text == text[:14] * 160_000 and "203.0.113.9" not in text
    assert starts == list(range(0, len(text), 14))


def test_edge_case_rows_pass_through_and_surrogates_are_deterministic_per_key(
    spark, replaced, as_on_a_cluster
):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "987-65-4321")] * 2]
    docs = with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "1 AS entities"
    )
    result_df = pseudonymize_pii(docs.repartition(3), KEY)
    assert result_df.columns == docs.columns
    surrogate_row = (None, extract_surrogates(replaced["987-65-4321"])[0])
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        surrogate_row,
        surrogate_row,
        *rows[:-2],
    ]
    assert (
        collect_sorted_rows(pseudonymize_pii(docs, "another key"), "doc_id", "text")[0]
        != surrogate_row
    )


def test_empty_corpus_returns_no_rows_and_empty_key_is_rejected(spark):
    assert (
        collect_sorted_rows(pseudonymize_pii(create_documents_df(spark, []), KEY)) == []
    )
    with pytest.raises(ValueError, match="secret key"):
        pseudonymize_pii(create_documents_df(spark, []), "")


def test_query_replaces_only_pii_in_sample(spark, sample):
    pii_pattern = r"[\w.]+@[\w.]*\w|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b[0-9a-fA-F]{40}\b|\b\d{16}\b"
    originals = sorted(read_table_rows(sample, "documents", "doc_id", "text"))
    results = collect_sorted_rows(
        queries.pii_surrogates(spark, sample), "doc_id", "text"
    )
    pairs = set()
    for (_, before), (_, after) in zip(originals, results, strict=True):
        assert re.split(pii_pattern, before) == re.split(pii_pattern, after)
        pairs.update(
            zip(
                re.findall(pii_pattern, before),
                re.findall(pii_pattern, after),
                strict=True,
            )
        )
    assert len(pairs) == len(dict(pairs)) == len({new for _, new in pairs}) > 30
    assert all(
        (old == new) == (old.isdigit() and not passes_luhn(old)) for old, new in pairs
    )
