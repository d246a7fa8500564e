"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from lanewise.llm import personal_data, queries, spans
from lanewise.operators import lookups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_input_rows,
    sort_rows,
)


def extract_digits(value):
    return [int(character) for character in value if character in "0123456789"]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def compute_expected_findings(text):
    text = text or ""
    rules = {
        pii_type: rule
        for pii_type, rule in PII_RULES.items()
        if pii_type != "email" or "@" in text
    }
    return ",".join(
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def collect_findings(spark, rows):
    sanitised_df = personal_data.sanitise(create_documents_df(spark, rows))
    return sanitised_df.select(
        "doc_id", spans.format_spans(F.col("findings"), list(PII_RULES), True)
    ).collect()


def test_sample_corpus_spans_match_reference_regexes(spark, data_dir):
    actual_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, data_dir).collect()
    }
    for doc in read_input_rows(data_dir):
        row, expected = actual_by_id.pop(doc["doc_id"]), compute_expected_findings(
            doc["text"]
        )
        assert row[1:5] == tuple(expected.count(pii_type) for pii_type in PII_RULES)
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert row.spans.startswith(expected) and bool(row.spans) == bool(expected)
    assert not actual_by_id


def test_edge_case_and_random_text_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    numbers = ["1", "255", "256", "0007", "9" * 12, "4111 1111-1111 1111"]
    fragments = [*"a_@@....+- ()é\U0001f600", *numbers, "x@y.z", "1.2.3"]
    rows = [
        *EDGE_CASE_ROWS,
        *((None, "".join(rng.choices(fragments, k=40))) for _ in range(1500)),
    ]
    expected = [(row[0], compute_expected_findings(row[1])) for row in rows]
    assert all(
        any(pii_type in findings for _, findings in expected) for pii_type in PII_RULES
    )
    assert sort_rows(collect_findings(spark, rows)) == sort_rows(expected)


def test_long_repetitive_text_avoids_stack_overflow_and_quadratic_time(spark):
    rows = [
        (1, "a" * 500_000 + " @"),
        (2, "1 " * 100_000),
        (3, "7" * 300_000),
        (4, "a@b" + ".c" * 100_000),
    ]
    assert dict(collect_findings(spark, rows)) == {
        1: "",
        2: "",
        3: "",
        4: "email:0:200003",
    }


@pytest.mark.parametrize("limit", [0, lookups.BROADCAST_BYTES])
def test_identifying_terms_are_generalised_or_redacted(spark, monkeypatch, limit):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", limit)
    background_rows = [
        (100 + i, f"write to the market {generate_text(i, 10)}") for i in range(60)
    ]
    rows = [
        (
            1,
            "Write to Marlowe Qzyx at MQ@mail.example today. One two three four five six, says qzyx.",
        ),
        (2, "the marlowe qzyx: mq@mail.example"),
        (3, "Unique neighbour +44 20 7946 0000"),
        (4, "Unique neighbour +44 20 7946 0000"),
        (5, "Marlowe wrote plays"),
        (6, None),
        *background_rows,
    ]
    sanitised = dict(
        personal_data.sanitise(create_documents_df(spark, rows))
        .select("doc_id", "sanitised")
        .collect()
    )
    assert sanitised == {
        **dict(rows),
        1: "Write to ma* [TERM] [TERM] [EMAIL] to*. [TERM] [TERM] th* [TERM] [TERM] [TERM], [TERM] [TERM].",
        2: "the ma* [TERM]: [EMAIL]",
        3: "[TERM] [TERM] [PHONE]",
        4: "[TERM] [TERM] [PHONE]",
    }


def sanitise_texts(spark, texts):
    sanitised_df = personal_data.sanitise(
        create_documents_df(spark, list(enumerate(texts)))
    )
    return [
        text for _, text in sorted(sanitised_df.select("doc_id", "sanitised").collect())
    ]


def test_protects_entity_mentioned_in_single_document(spark):
    background_texts = ["ask at home"] * 30
    assert sanitise_texts(spark, ["ask Qzyx at q@mail.example", *background_texts]) == [
        "ask [TERM] at [EMAIL]",
        *background_texts,
    ]


def test_name_is_counted_and_redacted_regardless_of_distance_from_entity(spark):
    filler = "one two three four five six seven"
    templates = ["{} {}", "{} one {}", *[f"{{}} {filler} {{}}"] * 8, *[filler] * 60]
    actual = sanitise_texts(
        spark, [template.format("Qzyx", "q@mail.example") for template in templates]
    )
    assert actual == [template.format("[TERM]", "[EMAIL]") for template in templates]


@pytest.mark.parametrize("limit", [0, lookups.BROADCAST_BYTES])
def test_sanitised_text_matches_brute_force_entity_term_scoring(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", limit)
    rng = random.Random(1)
    names = ["".join(rng.choices("abcdefghijklmnop", k=4)) for _ in range(200)]
    docs = [rng.choices(names, k=6) for _ in range(200)]
    for words in docs[:80]:
        for name in rng.choices(names[:50], k=rng.randint(1, 3)):
            words += [f"{name}@mail.example", f"{name}@work.example", name][
                : rng.randint(2, 3)
            ]
        rng.shuffle(words)
    term_sets = [
        {*words, *(f"{word[:2]}*" for word in words if "@" not in word)}
        for words in docs
    ]

    def probability(*terms):
        return sum(doc_terms.issuperset(terms) for doc_terms in term_sets) / len(
            term_sets
        )

    def disclosure_risk(term, entity):
        return math.log(
            probability(term, entity) / probability(term) / probability(entity)
        ) / -math.log(probability(entity))

    def sanitise_word(word, words):
        entities = [token for token in words if "@" in token]
        safe_terms = (
            term
            for term in (word, f"{word[:2]}*")
            if all(disclosure_risk(term, entity) < 0.8 for entity in entities)
        )
        return "[EMAIL]" if "@" in word else next(safe_terms, "[TERM]")

    expected = [
        " ".join(sanitise_word(word, words) for word in words) for words in docs
    ]
    assert all(any(marker in text for text in expected) for marker in ("*", "[TERM]"))
    assert sanitise_texts(spark, map(" ".join, docs)) == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_findings(spark, []) == []
