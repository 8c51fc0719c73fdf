"""Test the license scan on example notices. Copyright holders and years are fictitious."""

from __future__ import annotations

import re

import pytest

from kiosklens.llm import queries
from kiosklens.llm.license_rules import LEGAL_STEMS, RULES, SENTENCES, Rule
from kiosklens.llm.license_scan import scan_licenses
from tests.llm import corpora
from tests.llm.corpora import to_sorted_tuples, columns, documents, make_random_text

BSD_PREAMBLE = """/* Copyright (c) 2020 Nobody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above\n * copyright notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Nobody Inc. nor the names of its contributors may be used
 * to endorse or promote products derived from this software.
"""
MIT = "Permission is hereby granted, free of charge, to any person obtaining a\r\ncopy of it. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'

NOTICES = {
    BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: ["All-Rights-Reserved"],
    BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + "The weather is fine. "
    + BSD_BINARY_CLAUSE: ["All-Rights-Reserved"],
    MIT
    + "The above copyright notice and this permission notice shall be included.": [
        "MIT"
    ],
    BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + "The cat is under the bed. "
    + BSD_BINARY_CLAUSE: ["All-Rights-Reserved"],
    "All rights reserved. Released under BSD-3-Clause.": ["BSD-3-Clause"],
    "Released under GPLv2. Or, at your option, any later version.": [
        "GPL-2.0-or-later"
    ],
    MIT + WARRANTY_DISCLAIMER: ["MIT-0"],
    MIT: [],
    "# It is free software: you can redistribute it and/or modify\n# it under the terms of the GNU"
    " General Public Licence as published by\n# the Free Software Foundation, either version 2 of"
    " the License, or\n# (at your option) any later version.": ["GPL-2.0-or-later"],
    "Distributed under the GNU Lesser General Public License v2.1": ["LGPL-2.1"],
    "released under GPLv3!": ["GPL-3.0"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: BSD-3-Clause\nint main() {}": ["BSD-3-Clause"],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    " License.": ["CC-BY-NC-SA-4.0"],
    "All rights reserved\nLicensed under the Apache License, Version 2.0": [
        "Apache-2.0"
    ],
    "Released under the GNU Affero General Public License.": ["AGPL"],
    "Available under the Mozilla Public License 1.1": ["MPL"],
    "It is governed by a BSD-style license.": ["BSD"],
    "Available under the Creative Commons Attribution-ShareAlike License.": [
        "CC-BY-SA"
    ],
    "Licensed under CC BY-NC-ND 2.5.": ["CC-BY-NC-ND"],
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": ["GPL-3.0", "MIT"],
    "Licensed under the Apache License, Version 2.0 or the MIT license.": [
        "Apache-2.0",
        "MIT",
    ],
    "This software is published under the care of a college and MIT.": [],
    "This is not licensed under the GPL or the MIT License.": [],
    "This is not licensed under the MIT License.": [],
    "They lost their driving licence under the MIT bridge.": [],
    f"{make_random_text('long', 100_000)}. Released under the MIT License.": ["MIT"],
}
MULTI_LICENSE_TEXT = "Released under the MIT License. Licensed under CC BY-NC 4.0. See the licence. MIT rocks."
SAMPLE_LINES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def runs(spark, sample_tables):
    custom_rules = {
        "sentences": {"open": "take it", "close": "share it"},
        "rules": [Rule("House", "permissive", "open close")],
        "legal_stems": "take|share",
    }
    custom_df = documents(spark, [(1, "Take it. Share it."), (2, "Share it. Take it.")])
    return corpora.collect_results(
        spark,
        sample=lambda: queries.document_licenses(spark, sample_tables),
        notices=lambda: scan_licenses(
            documents(spark, enumerate([*NOTICES, MULTI_LICENSE_TEXT]))
        ),
        own_rules=lambda: scan_licenses(custom_df, **custom_rules),
        odd=lambda: scan_licenses(documents(spark, corpora.make_edge_case_documents())),
        empty=lambda: scan_licenses(documents(spark, [])),
    )


def test_sample_corpus_matches_substring_search(runs, sample_tables):
    expected = [
        (doc_id, [name for line, name in SAMPLE_LINES.items() if line in text])
        for doc_id, text in corpora.read_sample_documents(sample_tables)
    ]
    assert columns(runs["sample"], "doc_id", "licenses") == to_sorted_tuples(expected)
    assert {row["license"] for row in runs["sample"]} == {None, *SAMPLE_LINES.values()}


@pytest.mark.parametrize("number", range(len(NOTICES)))
def test_detects_license_from_wording_and_sentence_order(runs, number):
    (row,) = (row for row in runs["notices"] if row["doc_id"] == number)
    assert row["licenses"] == NOTICES[row["text"]]


def test_selects_most_restrictive_license(runs):
    (row,) = (row for row in runs["notices"] if row["text"] == MULTI_LICENSE_TEXT)
    assert row["license_sentences"] == ["grant-MIT", "grant-CC-BY-NC-4.0", "unknown"]
    assert row["licenses"] == ["MIT", "CC-BY-NC-4.0"]
    assert (row["license"], row["license_family"]) == ("CC-BY-NC-4.0", "restricted")


def test_stem_prefilter_preserves_all_grants(spark):
    verbs = (
        "Licensed|Released|Distributed|Available|Published|Provided|Modify it".split(
            "|"
        )
    )
    prefixes = [f"{verb} under" for verb in verbs]
    prefixes += ["Subject to", "Governed by", "SPDX-License-Identifier:", "License:"]
    license_names = [
        name.removeprefix("grant-") for name in SENTENCES if name.startswith("grant-")
    ]
    expected = {
        f"{prefix} {'Apache License' if name == 'Apache' else name}.": [name]
        for prefix in prefixes
        for name in license_names
    }
    expected |= {
        text: licenses for text, licenses in NOTICES.items() if len(text) < 1000
    }
    docs_df = documents(spark, enumerate(expected), clashing=False)
    prefiltered_df = scan_licenses(docs_df)
    full_scan_df = scan_licenses(docs_df, plain_stems="")
    rows = prefiltered_df.collect()
    assert {row["text"]: row["licenses"] for row in rows} == expected
    assert to_sorted_tuples(rows) == to_sorted_tuples(full_scan_df.collect())


def test_rules_use_only_known_sentences():
    referenced_sentences = {
        name.removesuffix("?") for rule in RULES for name in rule.sentences.split()
    }
    assert referenced_sentences <= SENTENCES.keys()
    assert re.search(LEGAL_STEMS, "all rights reserved")


def test_supports_custom_rules(runs):
    assert columns(runs["own_rules"], "doc_id", "license") == [(1, "House"), (2, None)]


def test_plan_has_no_python_udf_or_shuffle(spark, sample_tables, capsys):
    queries.document_licenses(spark, sample_tables).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_edge_case_documents(runs):
    expected = to_sorted_tuples(
        (*row, [], [], None, None) for row in corpora.make_edge_case_documents()
    )
    output_columns = ("license_sentences", "licenses", "license", "license_family")
    assert columns(runs["odd"], "doc_id", "text", *output_columns) == expected
    corpora.assert_other_columns_untouched(runs["odd"], "license", "licenses")


def test_empty_table(runs):
    assert runs["empty"] == []
