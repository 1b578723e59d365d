"""License detection generalizes to notices unseen in training and ignores ordinary prose."""

import pytest

from offermill.llm.licenses import UNKNOWN, LicenseClassifier, scan_licenses
from offermill.llm.queries import license_report
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, fetch_sql_rows

UNSEEN_NOTICES = {
    "This project is licensed under the MIT license - see the file for details.": "MIT",
    ' * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this'
    " file except in compliance with the License.": "Apache",
    "# Redistribution and use in source and binary forms, with or without\n# modification, are"
    " permitted provided that these conditions are met:": "BSD",
    "The code is released under the GNU General Public License, version 2 or later.": "GPL",
    "Our library is distributed under the GNU Lesser General Public License.": "LGPL",
    "// SPDX-License-Identifier: AGPL-3.0-only": "AGPL",
    "Text is available under CC BY-SA 4.0; more terms may apply.": "CC-BY-SA",
    "Photos are licensed under CC BY 4.0": "CC-BY",
    "This post is licensed under CC BY-NC 4.0 by the author.": "CC-BY-NC",
    "Copyright © 2021 Made Up Ltd. ALL RIGHTS RESERVED": "Proprietary",
    "He lost his license under the new public rules.": UNKNOWN,
    "Wir fahren mit dem Rad zum MIT und mit dem Bus zurück.": UNKNOWN,
    "Licensed under the Frobnitz Community License.": UNKNOWN,
}
COMMON_LICENSE_PHRASES = {
    "MIT License": "MIT",
    "Apache License": "Apache",
    "General Public": "GPL",
    "CC BY-NC": "CC-BY-NC",
    "All rights reserved": "Proprietary",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return LicenseClassifier.fit(
        documents(spark, [(seed, prose(seed)) for seed in range(300)])
    )


def test_classifies_unseen_notices_between_prose_paragraphs(spark, classifier):
    texts = [f"{prose(1000)}\n{notice}\n\n{prose(1001)}" for notice in UNSEEN_NOTICES]
    licenses_df = scan_licenses(
        documents(spark, list(enumerate(texts))), classifier
    ).orderBy("doc_id")
    assert [row.license for row in licenses_df.collect()] == list(
        UNSEEN_NOTICES.values()
    )


def test_detects_notice_in_long_paragraph_and_selects_most_restrictive_license(
    spark, classifier
):
    filler = prose(1002, 5000).replace("\n", " ")
    text = f"Released under the MIT License.\n{filler} Licensed under CC BY-NC 4.0. {filler}"
    row = scan_licenses(documents(spark, [(1, text)]), classifier).first()
    assert (row.licenses, row.license, row.terms) == (
        ["CC-BY-NC", "MIT"],
        "CC-BY-NC",
        "restricted",
    )
    assert [(notice.paragraph, notice.template_match) for notice in row.notices] == [
        (0, 1.0),
        (1, 1.0),
    ]


def test_license_report_matches_declared_licenses(spark, medium_dir):
    licenses_by_doc = dict(
        license_report(spark, medium_dir).select("doc_id", "licenses").collect()
    )
    mismatched_ids = [
        doc_id
        for doc_id, text in fetch_sql_rows(
            medium_dir, "SELECT doc_id, text FROM documents"
        )
        if licenses_by_doc[doc_id]
        != sorted(
            name for phrase, name in COMMON_LICENSE_PHRASES.items() if phrase in text
        )
    ]
    assert len(mismatched_ids) <= 1 and sum(map(bool, licenses_by_doc.values())) > 20


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "null", "none"]
)
def test_fit_and_scan_handle_edge_cases(spark, rows):
    docs_df = documents(spark, rows)
    licenses_df = scan_licenses(docs_df, LicenseClassifier.fit(docs_df)).select(
        "doc_id", "license", "terms"
    )
    assert_same_rows(licenses_df, [(doc_id, UNKNOWN, UNKNOWN) for doc_id, _ in rows])
