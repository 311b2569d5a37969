"""Tests for the license scanner on held-out notices and the sample corpus."""

from collections import Counter

import pytest

from pulsehouse.llm.corpus import DOCUMENTS
from pulsehouse.llm.license_scan import UNKNOWN, scan_licenses, train_license_model
from tests.llm.corpora import (
    Doc,
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
    load_sample_docs,
)

HELD_OUT_NOTICES = {
    "This project is licensed under the MIT license - see the LICENSE file.": "MIT",
    "/* Licensed under the Apache License, Version 2.0 (the 'License'); */": "Apache",
    "The library is licensed under the GNU Lesser General Public License v2.1.": "LGPL",
    "Our server is LICENSED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE.": "AGPL",
    "Free software, distributed under the GNU General Public License.": "GPL",
    "Photo licensed under CC BY-SA 4.0, via an archive": "CC-BY-SA",
    "Text licensed under CC BY 4.0.": "CC-BY",
    "# SPDX-License-Identifier: BSD-2-Clause": "BSD",
    f"{make_random_text(0, 400)} (c) 2020 Example Ltd. All rights reserved.": "proprietary",
    "The MIT campus was released from lockdown.": UNKNOWN,
    "Bring your license and the rights of way map; seats are reserved.": UNKNOWN,
    "An Apache helicopter flew over the general public.": UNKNOWN,
}
SAMPLE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark, study):
    return train_license_model(DOCUMENTS.load(spark, study))


def test_classifies_held_out_notices_and_edge_cases(spark, model):
    docs = [
        Doc(i, f"{make_random_text(i, 20)}\n{text}")
        for i, text in enumerate(HELD_OUT_NOTICES)
    ]
    expected = Counter(
        [
            *enumerate(HELD_OUT_NOTICES.values()),
            *((doc.doc_id, UNKNOWN) for doc in make_edge_case_docs()),
            (0, "MIT"),
        ]
    )
    assert (
        to_multiset(
            scan_licenses(
                make_docs_df(spark, [*docs, docs[0], *make_edge_case_docs()]), model
            ),
            "doc_id",
            "license",
        )
        == expected
    )


def test_detects_multiple_licenses_in_wrapped_paragraph(spark, model):
    text = "Intro\n\nAll rights reserved. Released\nunder the MIT License.\n\nsee mozilla public license"
    (row,) = scan_licenses(
        make_docs_df(spark, [Doc(1, text)]), model, separator="\n\n"
    ).collect()
    assert row.families == ["MIT", "proprietary"]
    assert {
        (notice.paragraph, notice.family) for notice in row.notices if notice.confirmed
    } == {(1, "MIT"), (1, "proprietary")}


def test_wrapped_notices_are_confirmed_once_by_default(spark, model):
    # These notices are synthetic test data.
    expected_by_text = {
        "Released under the\nMIT License": [(0, "MIT")],
        "Intro\n\nReleased\r\nunder\r\nthe\r\nMIT\r\nLicense": [(2, "MIT")],
        f"All rights reserved.\n{make_random_text(0, 20)}\n# Released under the\n# MIT License": [
            (0, "proprietary"),
            (2, "MIT"),
        ],
        "Licensed under the\nGNU Lesser General\nPublic License": [(0, "LGPL")],
        "Released under the\n\nMIT License": [],
        "The MIT campus was\nreleased from lockdown.": [],
    }
    rows = scan_licenses(
        make_docs_df(spark, [Doc(i, text) for i, text in enumerate(expected_by_text)]),
        model,
    ).collect()
    actual = {
        row.doc_id: [
            (notice.paragraph, notice.family)
            for notice in row.notices
            if notice.confirmed
        ]
        for row in rows
    }
    assert actual == dict(enumerate(expected_by_text.values()))


def test_sample_corpus_licenses_match_known_notices(spark, study, model):
    expected = {
        doc.doc_id: sorted(
            {
                SAMPLE_NOTICES[line]
                for line in doc.text.split("\n")
                if line in SAMPLE_NOTICES
            }
        )
        for doc in load_sample_docs(study)
    }
    rows = scan_licenses(DOCUMENTS.load(spark, study), model).collect()
    assert {row.doc_id: row.families for row in rows} == expected
    assert len({family for families in expected.values() for family in families}) == 5


def test_handles_empty_input_and_custom_templates(spark):
    model = train_license_model(
        make_docs_df(spark, []),
        {"house": ["For use within Example Ltd only"]},
        lookalikes=["Use only"],
    )
    assert scan_licenses(make_docs_df(spark, []), model).count() == 0
    assert (
        scan_licenses(
            make_docs_df(spark, [Doc(1, "for use within example ltd only!")]), model
        )
        .first()
        .license
        == "house"
    )
