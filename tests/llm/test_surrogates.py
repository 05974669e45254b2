"""Tests that surrogates preserve entity type, format and coreference. All PII here is synthetic."""

import ipaddress
import re
import unicodedata

import pyarrow as pa
import pytest

from starload.llm import replace_personal_data
from starload.llm.entities import (
    GIVEN_NAMES,
    canonicalize,
    find_mentions,
    iban_remainder,
    luhn_sum,
)
from starload.llm.jobs import personal_data_surrogates
from starload.llm.lookalikes import lay_out, generate_surrogate
from starload.llm.surrogates import assign_surrogates
from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_DOCS, doc, documents, prose
from tests.support import (
    assert_same_rows,
    query_duckdb,
    rows_of,
    shared_tables_dir,
    table,
)

KEY = b"made up for the tests"
SAMPLES = [
    ("email", "Write to {}.", "Kim.Lee7@mail.example.org"),
    ("email", "<{}>", "почта@пример.рф"),
    ("phone", "Call +1 {} now", "(415) 555-0134"),
    ("phone", "Call +44 {}.", "20 7946 0958"),
    ("card", "Pay with {}.", "4111 1111 1111 1111"),
    ("card", "{}", "9000123412341234"),
    ("iban", "To {} please", "DE89 3704 0044 0532 0130 00"),
    ("national_id", "SSN {}", "900-12-3456"),
    ("ipv4", "From {}:80", "203.0.113.45"),
    ("ipv6", "From {} on", "2001:db8::ff00:42"),
    ("mac", "Card {}.", "00:00:5e:00:53:af"),
    ("secret", 'token = "{}"', "0123456789abcdef0123456789abcdef01234567"),
    ("secret", "Use AKIA{}", "MADEUPFORTEST000"),
]


def detected_mentions(text):
    mentions = [
        m
        for _, _, text_mentions in find_mentions(pa.array([text]))
        for m in text_mentions
    ]
    return [(kind, text[start:end]) for start, end, kind in mentions]


def make_surrogate(kind, mention, attempt=0, key=KEY):
    return lay_out(
        kind,
        mention,
        generate_surrogate(key, kind, canonicalize(kind, mention), attempt),
    )


def unicode_scripts(text):
    return {unicodedata.name(char).split()[0] for char in text if char.isalpha()}


@pytest.mark.parametrize(("kind", "around", "written"), SAMPLES)
def test_surrogate_preserves_entity_type_and_format(kind, around, written):
    assert detected_mentions(around.format(written)) == [(kind, written)]
    surrogate = make_surrogate(kind, written)
    assert detected_mentions(around.format(surrogate)) == [(kind, surrogate)]
    assert re.sub(r"\w", "x", surrogate) == re.sub(r"\w", "x", written)
    assert len({written, surrogate, make_surrogate(kind, written, key=b"another")}) == 3


@pytest.mark.parametrize("attempt", range(6))
def test_surrogates_pass_checksum_and_ip_validation(attempt):
    assert luhn_sum(make_surrogate("card", "4111111111111111", attempt)) == 0
    assert (
        iban_remainder(make_surrogate("iban", "GB82WEST12345698765432", attempt)) == 1
    )
    assert ipaddress.ip_address(make_surrogate("ipv4", "198.51.100.7", attempt))


def test_ignores_non_pii_numbers_and_words():
    text = "Version 2.0.1 of 2024-01-15 12:30:45 costs 1,234,567.89, see 1.2.3.4.5, 127.0.0.1, "
    assert (
        detected_mentions(
            text + "999.1.1.1, std::map, token: something, the General Public License"
        )
        == []
    )


@pytest.mark.parametrize(("gender", "script"), GIVEN_NAMES)
def test_given_name_surrogates_preserve_gender_and_script(gender, script):
    name = GIVEN_NAMES[gender, script][0]
    assert detected_mentions(f"{name} Quillfeather")[0] == (f"{gender}_name", name)
    assert make_surrogate(f"{gender}_name", name) in GIVEN_NAMES[gender, script]
    assert unicode_scripts(make_surrogate(f"{gender}_name", name, attempt=3)) == {
        script
    }


def test_infers_gender_of_unlisted_names_from_titles_and_suffixes():
    assert detected_mentions("Mrs. Zorba Quill") == [
        ("female_name", "Zorba"),
        ("family_name", "Quill"),
    ]
    assert make_surrogate("family_name", "Выдумова").endswith("ова")
    assert unicode_scripts(make_surrogate("family_name", "Օրինակյան")) == {"ARMENIAN"}


def test_entity_maps_to_same_surrogate_across_documents(any_size):
    rows = [
        doc(
            1,
            "😀 Anna Quill é met Peter Quill. QUILL's is (415) 555-0134; Anna has a@b.example",
        ),
        doc(2, "Dr. Quill: 415.555.0134, A@B.EXAMPLE, 415.555.0135"),
        doc(2, "another text under the same id, to a@b.example"),
        *[doc(None, f"{prose(3, 5000)} a@b.example\n" * 3)] * 2,
    ]
    result = replace_personal_data(
        documents(any_size, [*rows, *EDGE_CASE_DOCS], clashing=True), KEY
    )
    unchanged_df = result.filter("size(entities) = 0").drop("entities")
    assert_same_rows(
        unchanged_df, [(*row, *CLASHING_COLUMNS) for row in EDGE_CASE_DOCS]
    )

    original_texts = {row[4]: row[1] for row in rows}
    pairs = set()
    for row in (changed_rows := result.filter("size(entities) > 0").collect()):
        text = original_text = original_texts[row.n_chars]
        for start, end, kind, surrogate in reversed(row.entities):
            text = text[:start] + surrogate + text[end:]
            pairs.add(
                (
                    canonicalize(kind, original_text[start:end]),
                    canonicalize(kind, surrogate),
                )
            )
        assert row.text == text
    originals, surrogates = map(set, zip(*pairs, strict=True))
    assert originals == {
        "anna",
        "peter",
        "quill",
        "4155550134",
        "4155550135",
        "a@b.example",
    }
    assert len(changed_rows) == 5 and len(pairs) == len(surrogates - originals) == 6


def test_resolves_collisions_when_name_pool_is_exhausted(spark):
    names = {name.lower() for name in GIVEN_NAMES["female", "LATIN"]}
    entities = table(
        spark, "kind string, value string", [("female_name", name) for name in names]
    )
    surrogates = dict(
        rows_of(assign_surrogates(entities.coalesce(1), KEY).drop("kind"))
    )
    assert surrogates.keys() == names and len(set(surrogates.values()) - names) == len(
        names
    )


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, [])).count() == 0


def test_job_replaces_pii_and_preserves_other_text(spark):
    data_dir = shared_tables_dir("sf0.01")
    pii_pattern = re.compile(
        r"\S+@\S+|\d{16}|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}|[0-9a-f]{40}"
    )
    original_texts = dict(
        rows_of(query_duckdb(data_dir, "SELECT doc_id, text FROM documents"))
    )
    for row in personal_data_surrogates(spark, data_dir).collect():
        values = pii_pattern.findall(original_texts[row.doc_id])
        assert row.n_entities == len(values) and not any(
            value in row.text for value in values
        )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub(
            "", original_texts[row.doc_id]
        )
