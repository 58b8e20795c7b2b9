"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

import time
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crystal_screen.llm import queries
from crystal_screen.llm.personal_data import mask_personal_data, scan
from tests.llm import brute_force
from tests.support import assert_rows_equal, collect_records

FRAGMENTS = [
    *"@@..+- ()a0é😀\n",
    "1.2",
    ".3.4",
    "255",
    "256",
    "0007",
    "+1 ",
    "x@y.z",
    "4111111111111111",
    "4111 ",
]


def find_spans(text):
    ((_, spans),) = scan(pa.array([text]))
    return spans


def test_query_matches_reference(spark, corpus):
    rows = collect_records(queries.personal_data_spans(spark, corpus.folder))
    texts = corpus.texts
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        # Skip purely alphabetic text: the email regex takes quadratic time on a single long word.
        spans = [] if text.isalpha() else brute_force.find_pii_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in brute_force.PII_DETECTORS
        ]
        assert row.base_sha256 == sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert (row.spans != serialized_spans) == ('token = "' in text.lower())


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_anchor_expansion_matches_reference_regexes(text):
    assert [
        span for span in find_spans(text) if span[0] in brute_force.PII_DETECTORS
    ] == brute_force.find_pii_spans(text)


@pytest.mark.parametrize(
    "text, kind, found",
    [
        ("See (HTTPS://example.org/a?b=c).", "url", "HTTPS://example.org/a?b=c"),
        ("ask @some_one, please", "handle", "@some_one"),
        (
            "IBAN: DE89 3704 0044 0532 0130 00 thanks",
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        ("my SSN is 123-45-6789.", "ssn", "123-45-6789"),
        ("Account no. 1234 5678 is empty", "account", "1234 5678"),
        ('access_token = "abc123def456".', "secret", "abc123def456"),
        ('secret_key = "abc123def456"', "secret", "abc123def456"),
        ("AWS_SECRET_ACCESS_KEY=made/Up+abc0123def", "secret", "made/Up+abc0123def"),
        ("{secretKey: 'abc123def456'}", "secret", "abc123def456"),
        ("Authorization: Bearer bWFkZQ.dXA1.a2V5 sent", "secret", "bWFkZQ.dXA1.a2V5"),
        ("postgres://user:p@ssword@localhost:5432/shop", "login", "user:p@ssword"),
        ("meet at 12 Main St. today", "address", "12 Main St"),
        ("lives at 221B Old Mill Road, upstairs", "address", "221B Old Mill Road"),
        (
            "IBAN ES91 2100 0418 4502 0005 1332 BIC MADEUPXX",
            "iban",
            "ES91 2100 0418 4502 0005 1332",
        ),
        ("Sie wohnt in der Übungsstraße 12a, oben", "address", "Übungsstraße 12a"),
        ("Büro: Beispieler Straße 5.", "address", "Beispieler Straße 5"),
        ("an die Max-Muster-Str. 7 senden", "address", "Max-Muster-Str. 7"),
        (
            "au 12 bis, rue de l'Exemple Perdu à midi",
            "address",
            "12 bis, rue de l'Exemple Perdu",
        ),
        (
            "vive en Calle del Ejemplo, 34 desde ayer",
            "address",
            "Calle del Ejemplo, 34",
        ),
        (
            "write to some.one [AT] example (dot) org!",
            "spelled_email",
            "some.one [AT] example (dot) org",
        ),
        ("some.one(at)example.org.", "spelled_email", "some.one(at)example.org"),
        ("source:2001:db8::8a2e:370:7334.", "ipv6", "2001:db8::8a2e:370:7334"),
        ("[2001:DB8:0:0:0:0:2:1]:443", "ipv6", "2001:DB8:0:0:0:0:2:1"),
        ("card 00:00:5E:00:53:AF: down", "mac", "00:00:5E:00:53:AF"),
    ],
)
def test_detects_spans_from_schemes_and_context_cues(text, kind, found):
    assert [
        (span_kind, text[start:end]) for span_kind, start, end in find_spans(text)
    ] == [(kind, found)]


@pytest.mark.parametrize(
    "text",
    [
        "IBAN DE00 3704 0044 0532 0130 00",
        "SSN 000-45-6789",
        "account 42 and subaccount 12345678",
        "a token of thanks; password: forgotten",
        "tokenizer = model2024x, secretary: Room12345, the bearer therefore",
        "redis://localhost:6379 and 5 Old Stories",
        "3 Long Roads and 4 people down the road",
        "http:// and a @ sign",
        "IBAN DE00 WORD WORD BIC",
        "Die Straße 5 Minuten entlang. Der Straße 2 Meter folgen",
        "la rue Principale, 3 ruelles Étroites y la calle tiene 4 casas",
        "meet [at] noon, (at) example.org",
        "at 12:30:45, std::face, a::b, ::1 and 10:20:30:40:50:60",
        ":".join(["a1"] * 16),
    ],
)
def test_near_matches_produce_no_false_positives(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a:",
        "a::",
        "ag:",
        "1.",
        "1 ",
        "+1",
        "a@",
        "a[at]",
        "Astraße ",
        " rue A",
        "token=",
        "token_",
        "://a:",
    ],
)
def test_repeated_anchors_are_scanned_in_linear_time(unit):
    start = time.process_time()
    find_spans(unit * 50_000)
    assert time.process_time() - start < 5


def test_masking_merges_overlapping_spans(documents):
    masked_df = mask_personal_data(
        documents(["é a@example.org, http://10.0.0.1/x!", None, "clean"])
    )
    assert_rows_equal(masked_df, [(0, "é <EMAIL>, <URL>!"), (1, None), (2, "clean")])
