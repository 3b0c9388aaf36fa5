"""Tests for the licence classifier on the supplied corpus and on notices not seen during training."""

import pytest

from markroute.llm.licences import UNKNOWN, fit_licence_model, scan_licences
from markroute.llm.queries import document_licences
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, uses_python_worker

# These notices, their copyright holders and the negative examples are synthetic test data.
NOTICES = {
    "Copyright 2031 Example Ltd. ALL RIGHTS RESERVED": "all-rights-reserved",
    "# The code here is released under the MIT licence, see COPYING": "mit",
    "Our plug-in is licensed under the Apache License (version 2.0)": "apache",
    "Widgets are distributed under the terms of the GNU General Public License version 2 or later": "gpl",
    "The library is licensed under the GNU Lesser General Public License v2.1": "lgpl",
    "Photo by A. Person, licensed under CC BY-SA 3.0": "cc-by-sa",
    "Photo by A. Person, licensed under CC BY 4.0": "cc-by",
    "This article is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    f"{generate_text(1, 300)} Released under the Mozilla Public License. {generate_text(2, 300)}": "mpl",
    "Licensed under the Imaginary Shared Works License, edition 7.": UNKNOWN,
    "He was released under the supervision of a professor from MIT.": UNKNOWN,
    "A general license is needed to fish in public waters.": UNKNOWN,
    "The rights of all passengers with reserved seats.": UNKNOWN,
}


@pytest.fixture(scope="module", params=["odd corpus", "empty corpus"])
def model(spark, request):
    rows = (
        [*make_edge_case_documents(), *((n, generate_text(n, 30)) for n in range(200))]
        if request.param == "odd corpus"
        else []
    )
    return fit_licence_model(with_clashing_columns(create_documents_df(spark, rows)))


def test_classifies_unseen_notices_and_labels_hard_negatives_unknown(spark, model):
    predictions = scan_licences(
        create_documents_df(spark, list(enumerate(NOTICES))), model
    ).select("text", "licence")
    assert dict(predictions.collect()) == NOTICES


def test_scans_every_paragraph_of_long_document(spark, model):
    text = "\n".join(
        [
            "All rights reserved.",
            *(generate_text(n, 10) for n in range(5000)),
            "Released under the MIT License.",
        ]
    )
    (result,) = scan_licences(create_documents_df(spark, [(1, text)]), model).collect()
    assert result.licences == ["all-rights-reserved", "mit"]
    assert [
        finding.paragraph for finding in result.findings if finding.probability > 0.5
    ] == [0, 5001]


def test_edge_cases_and_empty_input_have_no_licences(spark, model):
    scanned = scan_licences(
        with_clashing_columns(create_documents_df(spark, make_edge_case_documents())),
        model,
    )
    assert to_multiset(scanned.select("doc_id", "licence")) == to_multiset(
        (doc_id, UNKNOWN) for doc_id, _ in make_edge_case_documents()
    )
    assert scan_licences(create_documents_df(spark, []), model).collect() == []


def test_query_detects_corpus_licences_without_python_worker(spark, data_dir):
    family_by_keyword = {
        "GNU General": "gpl",
        "rights reserved": "all-rights-reserved",
        "BY-NC": "cc-by-nc",
        "MIT License": "mit",
    }
    family_by_keyword["Apache License"] = "apache"
    scanned = document_licences(spark, data_dir)
    actual = {
        (row.doc_id, family) for row in scanned.collect() for family in row.licences
    }
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text")
    assert actual == {
        (doc_id, family)
        for doc_id, text in rows
        for keyword, family in family_by_keyword.items()
        if keyword in text
    }
    assert len(actual) > 10 and not uses_python_worker(scanned)
