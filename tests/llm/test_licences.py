"""Test licence detection. The notices use public licence wording with fictional copyright holders."""

import pytest

from stayvalue.llm import queries
from stayvalue.llm.licences import scan_licences
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    build_rows_with_edge_cases,
)

BSD_CLAUSES = [
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided"
    " that the following conditions are met:\n *\n",
    " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n",
    " * 3. Neither the name of Acme Inc. nor any other may be used to endorse or promote products\n"
    " *    derived from this software without permission.\n",
]
COPYRIGHT_HEADER = "/* Copyright (c) 2020 Acme Inc.\n * All rights reserved.\n *\n"
MIT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software (the "Software").\n',
    "The above copyright notice and this permission notice shall be included in all copies.\n",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
)
LICENCE_NOTICES = {
    "Released under the MIT License.": ["MIT"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "All rights reserved.": ["All-Rights-Reserved"],
}
LICENCE_CASES = [
    (COPYRIGHT_HEADER + "".join(BSD_CLAUSES), ["BSD-3-Clause"], "permissive"),
    ("".join(BSD_CLAUSES[:3]), ["BSD-2-Clause"], "permissive"),
    (BSD_CLAUSES[0] + BSD_CLAUSES[2] + BSD_CLAUSES[1], ["Unknown"], "unknown"),
    ("".join(MIT), ["MIT"], "permissive"),
    (MIT[0] + MIT[2], ["MIT-0"], "permissive"),
    (COPYRIGHT_HEADER, ["All-Rights-Reserved"], "proprietary"),
    (
        "# You can redistribute it and/or modify it under the terms of the GNU Lesser General\n# Public License as"
        " published by the Free Software Foundation; either version 2.1 of the\n# License, or (at your option) any"
        " later version.",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"], "permissive"),
    (
        "RELEASED!! UNDER!! THE!! MIT!! LICENCE.!! Distributed under GPLv2",
        ["GPL-2.0-only", "MIT"],
        "copyleft",
    ),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public-domain",
    ),
    ("Licensed under the Acme Friendly License.", ["Unknown"], "unknown"),
    ("This file is not licensed under the MIT License.", ["Unknown"], "unknown"),
    (
        "She wrote about the MIT License and lost her driving licence. Published by MIT Press.",
        [],
        "none",
    ),
    (
        "Compression is provided by zlib. The BSD sockets are available under load.",
        [],
        "none",
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.doc_id: row
        for row in scan_licences(
            create_documents_df(spark, enumerate(case[0] for case in LICENCE_CASES))
        ).collect()
    }


@pytest.mark.parametrize("number", range(len(LICENCE_CASES)))
def test_detects_licences_and_category(scanned, number):
    assert (scanned[number].licences, scanned[number].category) == LICENCE_CASES[
        number
    ][1:]


def test_sentences_are_reported_in_order(scanned):
    clauses = ["bsd-permission", "bsd-source", "bsd-binary", "bsd-endorsement"]
    assert scanned[0].sentences == ["copyright", "reserved", *clauses]


def test_handles_edge_case_rows_and_very_long_texts(spark, rng):
    notice = "Released under the MIT License"
    rows = build_rows_with_edge_cases(
        [
            " ".join(generate_words(rng, 100_000)) + f"\n{notice}",
            f"{notice}. " * 2_000,
            "under " * 50_000,
        ]
    )
    result_df = scan_licences(create_documents_df(spark, rows)).select(
        "doc_id", "licences"
    )
    assert_same_rows(
        result_df,
        [(doc_id, ["MIT"] if notice in (text or "") else []) for doc_id, text in rows],
    )
    assert scan_licences(create_documents_df(spark, [])).collect() == []


def test_query_finds_all_notices_without_python_udfs_or_shuffle(spark, sample, capsys):
    findings_df = queries.licence_findings(spark, sample.folder)
    licences_by_doc_id = {row.doc_id: row.licences for row in findings_df.collect()}
    for row in queries.read_table(spark, sample.folder, "documents").collect():
        assert licences_by_doc_id[row.doc_id] == sorted(
            name
            for notice in LICENCE_NOTICES
            if notice in row.text
            for name in LICENCE_NOTICES[notice]
        )
    findings_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
