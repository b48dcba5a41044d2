"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from airledger.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    mask_personal_data,
)
from airledger.llm.queries import personal_data_spans
from tests.llm.support import make_edge_case_rows, read_sample_rows
from tests.support import sort_nulls_first, to_sorted_tuples

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    weighted = (
        digit * (1 + idx % 2) for idx, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(sum(divmod(term, 10)) for term in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_valid_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_valid_spans_match_reference_regexes(corpus):
    rng = random.Random(3)
    parts = [
        *"@..+-_ (\n😀é07",
        "a@b.c",
        "255",
        "256",
        "0099",
        "1.2.3",
        "+49 30",
        "12345",
        CARD_NUMBER,
    ]
    rows = [(k, "".join(rng.choices(parts, k=rng.randrange(40)))) for k in range(1_500)]
    rows += [
        *make_edge_case_rows(),
        (-1, "1-" * 20_000),
        (-2, "a@" + "b." * 20_000),
        (-3, "é 1.2.3.4," * 3_000),
    ]
    actual = [
        (doc_id, [(s["kind"], s["start"], s["end"]) for s in spans if s["is_valid"]])
        for doc_id, spans in find_personal_data(corpus(rows)).collect()
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(
        (doc_id, find_valid_spans(text)) for doc_id, text in rows
    )


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    predictions = np.where(
        rng.random((50_000, 4)) < true_reliabilities, labels, -labels
    )
    votes = predictions * (rng.random((50_000, 4)) < 0.7)
    estimates = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimates == pytest.approx(true_reliabilities, abs=0.02)


@pytest.mark.parametrize("copies", [1, 40])
def test_rarely_outvoted_labeler_stays_effective_across_corpus_sizes(corpus, copies):
    secret = 'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"'
    docs = corpus(enumerate([*[secret] * 20, f"order {CARD_NUMBER} now"] * copies))
    masked = set(to_sorted_tuples(mask_personal_data(docs), "text"))
    assert masked == {('token = "[SECRET]"',), ("order [CARD] now",)}


def test_invalid_card_number_is_masked_only_with_other_evidence(corpus):
    expected_by_input = {
        "lot 4111111111111112 of 7000000000000001": "lot 4111111111111112 of 7000000000000001",
        "my card 4111111111111112": "my card [NUMBER]",
        "use 4111 1111 1111 1112": "use [NUMBER]",
        "use 378282246310005": "use [NUMBER]",
    }
    result = mask_personal_data(corpus(enumerate(expected_by_input)))
    assert to_sorted_tuples(result, "doc_id", "text") == list(
        enumerate(expected_by_input.values())
    )


def test_international_phone_number_is_single_span(corpus):
    [(_, spans)] = find_personal_data(corpus([(1, "at +1 (202) 555-0147.")])).collect()
    assert [tuple(span) for span in spans] == [("phone", 3, 20, True)]


def test_classifier_adds_spans_without_false_positives(corpus):
    expected_by_input = {
        f"😀 ann@mail.example.com, {CARD_NUMBER}.": "😀 [EMAIL], [CARD].",
        "+1 (202) 555-0147 from 10.1.2.3": "[PHONE] from [IP]",
        "+12.34.56.78@example.org": "[PHONE]",
        "Dear Maria Schmidt, call (202) 555-0147": "Dear [NAME], call [PHONE]",
        "Ask Dr. Quill Varnok.": "Ask Dr. [NAME].",
        "password=0a1b2c3d4e or passwd: 'hunter2'": "password=[SECRET] or passwd: '[SECRET]'",
        "my SSN is 123-45-6789": "my SSN is [NUMBER]",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
    }
    non_pii = [
        None,
        "",
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9",
        "on 2024-01-15, 12 of 1500 came",
        "The Times on Baker Street",
        "version 1.2.3.400",
        "ISBN 978-3-16-148410-0",
        "width=1024px",
        "the key: patience",
    ]
    docs = corpus(enumerate([*expected_by_input, *non_pii]))
    result = mask_personal_data(docs)
    assert result.columns == docs.columns
    assert to_sorted_tuples(result, "doc_id", "text") == list(
        enumerate([*expected_by_input.values(), *non_pii])
    )


def test_preserves_edge_case_rows_and_handles_empty_input(corpus):
    assert to_sorted_tuples(
        mask_personal_data(corpus(make_edge_case_rows())), "doc_id", "text"
    ) == sort_nulls_first(make_edge_case_rows())
    assert find_personal_data(corpus([])).count() == 0


def test_query_runs_on_sample_without_python_udfs_or_shuffle(spark, sample):
    result = personal_data_spans(spark, sample)
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().simpleString()
    )
    rows = {row.doc_id: row for row in result.collect()}
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        row, spans = rows[doc_id], find_valid_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", text) or not row.spans
        assert "secret" in row.spans or 'token = "' not in text
        extra_kinds = {
            span.partition(":")[0]
            for span in row.spans.split(",")
            if span not in serialized_spans
        }
        assert extra_kinds <= {"", "secret"}
