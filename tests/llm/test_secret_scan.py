"""All credentials in this module are fake test data."""

import hashlib
import re

from pyspark.sql import functions as F

from lanewise.llm import queries, secret_scan, spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_input_rows,
    sort_rows,
)

SECRET_ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TOKEN = "zz_Q7r2Kp9Lm4Xv8Tn3Wy6Gh1Js5"
OTHER_TOKEN = "zz_M3k8Rt2Yp7Nq4Vx9Hs6Lw1Gj5"


def compute_expected_findings(text):
    text = text or ""
    findings = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 12
    ]
    findings += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    findings += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 16
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(findings))


def scan(spark, rows):
    return secret_scan.scan_secrets(
        create_documents_df(spark, rows), repository="doc_id", owner="source"
    )


def test_sample_corpus_spans_match_reference_regexes(spark, data_dir):
    rows_by_doc_id = {
        row.doc_id: row for row in queries.secret_spans(spark, data_dir).collect()
    }
    for doc in read_input_rows(data_dir):
        row, expected = rows_by_doc_id.pop(doc["doc_id"]), compute_expected_findings(
            doc["text"]
        )
        assert row[1:4] == tuple(
            expected.count(kind) for kind in secret_scan.BASE_KINDS
        )
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
    assert not rows_by_doc_id


def test_edge_case_spans_match_reference_regexes(spark):
    texts = [
        '\U0001f600 PassWord\' :  "abcdefghijkl" api_key=abcdefghijk APIKEY=0123456789abcdef0',
        "token=secret=abc token\t=abcdefghijklmnop ſecret=abcdefghijklmnop toKen=abcdefghijklmnop",
        f"AKIA{'Z' * 13} xAKIA{'Z' * 14}y AKIAAKIA{'7' * 20} {'f' * 15} {'f' * 16}",
        "é 0123456789abcdef" * 20_000,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((None, text, None, None) for text in texts),
        (7, texts[0]),
        (7, texts[0]),
    ]
    spans_df = scan(spark, rows).select(
        "doc_id", spans.format_spans(F.col("secrets"), secret_scan.BASE_KINDS, False)
    )
    assert sort_rows(spans_df.collect()) == sort_rows(
        (row[0], compute_expected_findings(row[1])) for row in rows
    )


def test_example_verdict_requires_many_owners_and_repositories(spark):
    widely_shared = [(i, f"use {TOKEN} here", "en", f"owner{i % 5}") for i in range(10)]
    single_owner = [
        (100 + i, f"use {OTHER_TOKEN} here", "en", "busy") for i in range(40)
    ]
    few_repositories = [
        (200 + n % 9, "secret: 'q8Zk2mWx7Rt4'", "en", f"owner{n % 9}")
        for n in range(27)
    ]
    non_secrets = [
        (300, "password = your_password_here"),
        (301, "anOrdinaryButVeryLongIdentifier2024"),
        (302, None),
    ]
    rows_by_doc_id = {
        row.doc_id: row
        for row in scan(
            spark, widely_shared + single_owner + few_repositories + non_secrets
        ).collect()
    }

    def get_scan_result(doc_id):
        row = rows_by_doc_id[doc_id]
        return row.redacted, [
            (secret.kind, secret.repositories, secret.owners, secret.verdict)
            for secret in row.secrets
        ]

    assert get_scan_result(0) == (f"use {TOKEN} here", [("opaque", 10, 5, "example")])
    assert get_scan_result(100) == ("use [SECRET] here", [("opaque", 40, 1, "live")])
    assert get_scan_result(200) == ("secret: '[SECRET]'", [("assign", 9, 9, "live")])
    assert get_scan_result(300) == (
        "password = your_password_here",
        [("assign", 1, 1, "placeholder")],
    )
    assert get_scan_result(301) == ("anOrdinaryButVeryLongIdentifier2024", [])
    assert get_scan_result(302) == (None, [])


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []).count() == 0
