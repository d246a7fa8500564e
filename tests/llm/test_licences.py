import hashlib
import textwrap

from lanewise.llm import licences, queries
from lanewise.llm.known_licences import LICENCE_TEXTS, load_published_texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_input_rows,
    sort_rows,
)


def scan(spark, rows, catalogue_df=None):
    catalogue_df = (
        licences.built_in_catalogue(spark) if catalogue_df is None else catalogue_df
    )
    return licences.scan_licences(
        create_documents_df(spark, rows), catalogue_df
    ).collect()


def rewrap_text(text, width, line_prefix):
    with_new_bullets = (
        text.replace("\n1. ", "\n\n* ")
        .replace("\n2. ", "\n\n(b) ")
        .replace("\n3. ", "\n\niii) ")
    )
    paragraphs = with_new_bullets.split("\n\n")
    return textwrap.indent(
        "\n\n".join(textwrap.fill(paragraph, width) for paragraph in paragraphs),
        line_prefix,
    )


def test_recognises_licence_regardless_of_formatting(spark):
    # The copyright holders are fictitious.
    transforms = [
        str.upper,
        lambda text: f"Copyright (c) 2019-2021 Jane Roe\r\nAll rights reserved.\r\n\r\n{text}",
        lambda text: f"© Example Ltd\nCopyright The Example Authors\n{text}",
        lambda text: text.replace("icense", "icence")
        .replace(" and ", " & ")
        .replace("http:", "https:"),
        lambda text: text.replace('"', "“").replace(",", ";"),
        lambda text: text.replace("COPYRIGHT HOLDER ", "COPYRIGHT\nOWNER "),
        *(
            lambda text, width=width: f"/*\n{rewrap_text(text, width, ' * ')}\n */"
            for width in range(45, 100, 3)
        ),
    ]
    cases = [
        (licence, transform(text))
        for licence, text in LICENCE_TEXTS.items()
        if len(text) > 100
        for transform in transforms
    ]
    cases += [
        (
            "MIT",
            f"The MIT License (MIT)\n\nCopyright 2020 Jane Roe\n\n{LICENCE_TEXTS['MIT']}",
        )
    ]
    actual = sorted(
        scan(spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)])
    )
    assert [row.licence for row in actual] == [licence for licence, _ in cases]


def test_recognises_long_licences_with_optional_appendix_unless_terms_are_modified(
    spark,
):
    texts = load_published_texts()
    assert {
        "Apache-2.0",
        "GPL-2.0-only",
        "GPL-3.0-only",
        "LGPL-3.0-only",
        "MPL-2.0",
        "CC0-1.0",
    } <= set(texts)
    cases = [
        *texts.items(),
        *(
            (licence, text.split("END OF TERMS")[0].upper())
            for licence, text in texts.items()
        ),
    ]
    cases += [(None, text.replace(" any ", " no ")) for text in texts.values()]
    # The copyright holder is fictitious.
    cases += [
        (
            "Apache-2.0",
            texts["Apache-2.0"].replace(
                "[yyyy] [name of copyright owner]", "2020 Jane Roe"
            ),
        )
    ]
    actual = sorted(
        scan(spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)])
    )
    assert [row.licence for row in actual] == [licence for licence, _ in cases]


def test_modified_terms_and_incidental_mentions_do_not_match(spark):
    texts = [
        LICENCE_TEXTS["MIT"].replace("without restriction", "with restriction"),
        LICENCE_TEXTS["MIT"] + "\nThe Software shall not be sold.",
        "It was never released under the MIT License.",
    ]
    assert {
        (row.licence, *row.notices) for row in scan(spark, list(enumerate(texts)))
    } == {(None,)}


def test_detects_licence_notices_in_sample_corpus(spark, large_data_dir):
    licence_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Released under the MIT License.": "MIT",
    }
    notices = {
        row.doc_id: row.notices
        for row in queries.licence_matches(spark, large_data_dir).collect()
    }
    assert set(licence_by_notice.values()) <= {
        licence for doc_notices in notices.values() for licence in doc_notices
    }
    for doc in read_input_rows(large_data_dir):
        assert {
            licence_by_notice[line]
            for line in doc["text"].split("\n")
            if line in licence_by_notice
        } <= set(notices[doc["doc_id"]])
        assert not notices[doc["doc_id"]] or any(
            word in doc["text"].lower() for word in ("licen", "rights", "domain")
        )


def test_uses_custom_catalogue_and_returns_all_edge_case_rows(spark):
    entries = [
        ("B", "Two words"),
        ("A", "two, words!"),
        ("empty", "..."),
        ("null", None),
    ]
    actual = scan(
        spark,
        EDGE_CASE_ROWS,
        spark.createDataFrame(entries, "licence string, text string"),
    )
    expected = [
        (row[0], "A" if row[1] == "  two   words " else None) for row in EDGE_CASE_ROWS
    ]
    assert sort_rows((row.doc_id, row.licence) for row in actual) == sort_rows(expected)
    assert {row.digest for row in actual if row.doc_id in (0, 1, 2, 3)} == {
        hashlib.sha256().hexdigest()
    }


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []) == []
