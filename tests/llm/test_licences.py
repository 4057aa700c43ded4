"""Tests for full, wrapped, reordered and negated licence notices. Copyright holders are fictional."""

import time

import regex

from tests.llm.support import make_documents_df, edge_case_rows, generate_text
from tests.support import get_dataset_dir, get_physical_plan, rows_of
from tickloom.llm import licences
from tickloom.llm.licences import scan_licences
from tickloom.llm.tables import read

BSD_GRANT = """Copyright (c) 2020 Example Ltd. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright\n * notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = (
    " * 3. Neither the name of Example nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission.\n"
)
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies."""
GPL = """You can redistribute it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 2 of the License, or (at your option) any later
version."""

CASES = [
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, [], "unknown"),
    (MIT, ["MIT"], "permissive"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: LGPL-2.1-or-later",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    ("LICENCED UNDER THE APACHE LICENCE, V2.0", ["Apache-2.0"], "permissive"),
    ("a | b |\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    ("Creative Commons Attribution-ShareAlike license.", ["CC-BY-SA"], "copyleft"),
    ("All rights\nreserved.", ["All-Rights-Reserved"], "restricted"),
    (
        f"Released under the MIT License. {GPL} {MIT}",
        ["MIT", "GPL-2.0-or-later"],
        "copyleft",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Use needs a licence from us.", [], "unknown"),
    ("She studied at MIT and had permission to do so.", [], "none"),
    ("SPDX-License-Identifier: MIT AND GPL-3.0-only", ["MIT", "GPL-3.0"], "copyleft"),
    (
        "The code is under the MIT License and the data under CC BY-NC 4.0.",
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    ("This work is not available under CC BY 4.0.", [], "unknown"),
    ("It is not under MIT or ISC but under the AGPL.", ["AGPL-3.0"], "copyleft"),
    ("You may not use it except under GPL-2.0+.", ["GPL-2.0-or-later"], "copyleft"),
    ("Released under the GPLv3.", ["GPL-3.0"], "copyleft"),
    ("Released under MIT.", ["MIT"], "permissive"),
    ("We spoke about the GPL.", [], "unknown"),
    (
        "Under the GNU General Public License version 2, see section 3.",
        ["GPL-2.0"],
        "copyleft",
    ),
    (GPL.replace("Foundation,", "Foundation;"), ["GPL-2.0-or-later"], "copyleft"),
    (
        "Subject to the terms of the Mozilla Public\n * License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "MIT licensed, for non-commercial use only.",
        ["MIT", "Noncommercial-Only"],
        "restricted",
    ),
    (
        f"{generate_text(1, 50_000)}\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
]


def test_detects_licences_and_terms_in_notices(spark):
    actual_df = scan_licences(
        make_documents_df(spark, enumerate(text for text, *_ in CASES))
    )
    assert rows_of(actual_df.select("licences", "terms")) == [
        tuple(case[1:]) for case in CASES
    ]


def reference_licences(text: str) -> list[str]:
    """Apply the scanner's rule tables to every sentence in Python, without keyword prefiltering."""

    def apply_rewrites(text: str, rewrites) -> str:
        for pattern, replacement in rewrites:
            text = regex.sub(pattern, replacement.replace("$", "\\"), text)
        return text

    tags = []
    for sentence in regex.split(licences.SENTENCE_END_PATTERN, text):
        tagged = apply_rewrites(
            sentence.lower(), (*licences.NORMALIZATION_RULES, *licences.TAGGING_RULES)
        )
        tag_start_pattern = (
            "[<{]"
            if regex.search(licences.LICENCE_DECLARATION_PATTERN, tagged)
            else "<"
        )
        fallback_tags = ["UNKNOWN"] * bool(
            regex.search(licences.LEGAL_TERMS_PATTERN, tagged)
        )
        tags += regex.findall(tag_start_pattern + "([^>}]+)", tagged) or fallback_tags
    rules = (
        (f"(?<= ){tag_pattern}(?= )", f"{terms}={name}")
        for name, terms, tag_pattern in licences.LICENCE_RULES
    )
    return [
        *dict.fromkeys(
            regex.findall(r"=(\S+)", apply_rewrites(f" {' '.join(tags)} ", rules))
        )
    ]


def test_scan_matches_reference_without_keyword_prefilter(spark):
    standard_rows = rows_of(
        read(spark, get_dataset_dir("sf0.001"), "documents").select("text")
    )
    texts = [text for text, *_ in standard_rows + CASES]
    actual = rows_of(
        scan_licences(make_documents_df(spark, enumerate(texts))).select("licences")
    )
    assert actual == [(reference_licences(text),) for text in texts]


def test_scans_megabyte_sentence_in_linear_time(spark):
    phrases = ["provided as is", "in no event", "not licensed under the", "gpl"]
    docs = make_documents_df(
        spark, [(1, f"{phrase} " * (2**20 // len(phrase))) for phrase in phrases]
    )
    start_time = time.monotonic()
    assert len(scan_licences(docs).select("terms").collect()) == 4
    assert time.monotonic() - start_time < 60


def test_edge_cases_have_no_licence_and_plan_has_no_python_udf_or_shuffle(spark):
    actual_df = scan_licences(make_documents_df(spark, edge_case_rows()))
    assert rows_of(actual_df) == [
        (doc_id, [], "none", []) for doc_id, _ in edge_case_rows()
    ]
    assert "Python" not in get_physical_plan(
        actual_df
    ) and "Exchange" not in get_physical_plan(actual_df)
    assert scan_licences(make_documents_df(spark, [])).collect() == []
