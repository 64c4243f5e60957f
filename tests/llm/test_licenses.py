"""Test licence matching against dense TF-IDF and inheritance against a parent directory walk, using synthetic files."""

import random

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns
from visitodds.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from visitodds.llm.licenses import TemplateIndex, scan_licenses

FILE_SCHEMA = "doc_id long, repository string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
BSD = """/* Copyright (c) 2001 Made Up Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * - Redistributions of source code must retain the above copyright notice,
 *   this list of conditions and the following disclaimer.
 *
 * - Redistributions in binary form must reproduce the above copyright notice,
 *   this list of conditions and the following disclaimer in the documentation
 *   and/or other materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """ *
 * - Neither the name of Made Up Inc. nor the names of its contributors may be used to endorse
 *   or promote products derived from this software without specific prior written permission.
"""
LGPL_HEADER = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""


@pytest.fixture(scope="module")
def index():
    return TemplateIndex()


def test_sparse_cosine_similarity_matches_dense():
    index = TemplateIndex([("A", "red red fox"), ("B", "red hen")])
    idf = np.log(4 / np.array([3, 2, 2, 2, 2, 2, 1, 1]))
    # The columns are red, fox, hen, "red red", "red fox", "red hen", runs and "fox runs".
    vectors = idf * [
        [2, 1, 0, 1, 1, 0, 0, 0],
        [1, 0, 1, 0, 0, 1, 0, 0],
        [1, 1, 0, 0, 1, 0, 1, 1],
    ]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert index.cosines("# Red fox, runs!") == pytest.approx(vectors[:2] @ vectors[2])


def test_each_template_matches_its_own_license(index):
    assert [(name, index.match(text)) for name, text in TEMPLATES] == [
        (name, (name, 1)) for name, _ in TEMPLATES
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (BSD, "BSD-2-Clause"),
        (BSD + BSD_THIRD_CLAUSE, "BSD-3-Clause"),
        (LGPL_HEADER, "LGPL-2.1"),
        (LGPL_HEADER.replace("Lesser ", "").replace("2.1", "3"), "GPL-3.0"),
        (
            '// Licensed under the Apache License, Version 2.0 (the "License");\n// you may not use',
            "Apache-2.0",
        ),
        ("x = 1\n# SPDX-License-Identifier: MPL-2.0\ny = 2", "MPL-2.0"),
        ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("RELEASED!! UNDER!! THE!! MIT!! LICENCE.!!", "MIT"),
        ("Copyright 2020 Made Up Inc. All rights reserved.", RIGHTS_RESERVED),
        (f"{MIT}\n{APACHE}", "Apache-2.0"),
        ("The vet was licensed under the old rules, and asked permission.", None),
        ("Released under the Frobnicator License.", None),
        ("Licensed under the Apache License, Version 1.1.", None),
    ],
    ids=lambda value: str(value)[:30],
)
def test_identifies_license_notices(index, text, expected):
    assert (index.match(text) or [None])[0] == expected


def test_detects_only_declared_licenses_in_sample_documents(index, sample_texts):
    license_by_phrase = {
        "MIT LICENSE": "MIT",
        "APACHE": "Apache-2.0",
        "GNU GENERAL": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    license_by_phrase["RIGHTS RESERVED"] = RIGHTS_RESERVED
    for text in sample_texts.values():
        if not set(text) & set("#*$%&|!"):
            expected = {
                name
                for phrase, name in license_by_phrase.items()
                if phrase in text.upper()
            }
            assert (index.match(text) or [None])[0] in (expected or {None})


def test_files_inherit_from_nearest_license_file(spark, either_route):
    rng = random.Random(1)
    folders = [
        tuple(rng.choices(["a", "ab", "b"], k=rng.randrange(5))) for _ in range(200)
    ] + [("a", "b")] * 100
    locations = [(rng.choice("RS"), folder) for folder in folders]
    license_texts = {
        location: rng.choice([MIT, APACHE])
        for location in locations[:25]
        if location != ("S", ())
    }
    rows = [
        (-1, repo, "/".join([*folder, "LICENSE.md"]), text)
        for (repo, folder), text in license_texts.items()
    ]
    expected = []
    for doc_id, (repo, folder) in enumerate(locations):
        rows.append((doc_id, repo, "/".join([*folder, "code.py"]), "pass"))
        ancestors = [
            folder[:depth]
            for depth in range(len(folder) + 1)
            if (repo, folder[:depth]) in license_texts
        ]
        spdx_id = (
            "MIT"
            if ancestors and license_texts[repo, ancestors[-1]] == MIT
            else "Apache-2.0"
        )
        expected.append(
            (doc_id, spdx_id, "/".join([*ancestors[-1], "LICENSE.md"]))
            if ancestors
            else (doc_id, None, None)
        )
    result = scan_licenses(spark.createDataFrame(rows, FILE_SCHEMA)).filter(
        "doc_id >= 0"
    )
    assert_same_rows(
        result.select("doc_id", "license", "license_path").collect(), expected
    )


def test_handles_headers_unknown_licenses_ties_and_edge_cases(spark):
    cases = [
        ("R", "LICENSE-MIT", MIT, "MIT", "license_file"),
        ("R", "/./LICENSE-APACHE", APACHE, "Apache-2.0", "license_file"),
        (
            "R",
            "src/own.c",
            " ".join(generate_words(1, 50_000)) + "\n" + MIT,
            "MIT",
            "header",
        ),
        ("R", "src//license.py", "pass", "Apache-2.0", "inherited"),
        ("R", "vendor/COPYING", None, "NOASSERTION", "license_file"),
        ("R", "vendor/deep/x.c", "pass", "NOASSERTION", "inherited"),
        ("R", "", "pass", "Apache-2.0", "inherited"),
        ("R", None, "pass", None, "none"),
        (None, "LICENSE", MIT, "MIT", "license_file"),
        (None, "x.c", "pass", None, "none"),
        (None, None, MIT, "MIT", "header"),
        *(
            ("R", "same", text, "Apache-2.0", "inherited")
            for text in EDGE_CASE_TEXTS * 2
        ),
    ]
    files = with_conflicting_columns(
        spark.createDataFrame([(None, *case[:3]) for case in cases], FILE_SCHEMA),
        "license",
        "match",
        "own",
    )
    result = scan_licenses(files).select("repository", "path", "license", "origin")
    assert_same_rows(result.collect(), [(*case[:2], *case[3:]) for case in cases])
    assert scan_licenses(files.limit(0)).collect() == []
