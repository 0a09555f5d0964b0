"""Tests for license detection. Copyright holders and projects are fictional."""

from martwright.llm.licenses import scan_licenses
from tests.llm.corpus import column, make_documents_df, generate_prose

MIT = """/* Copyright (c) 2020 Example Ltd
 * Permission is hereby granted, free of charge, to any person
 * obtaining a copy of this software, to deal in the
 * Software without restriction, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be
 * included in all copies.
 *
 * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
 * WARRANTY OF ANY KIND. */"""

GRANT_CLAUSE = "Redistribution and use in source and binary forms, with or without modification, are free."
SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
NO_ENDORSEMENT_CLAUSE = (
    "3. No name may be used to endorse or promote products derived from this software."
)
WARRANTY_DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY EXAMPLE ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTY GOES."

NOTICES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "junk***\nLICENCED  UNDER THE APACHE LICENCE, VERSION 2.0": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "noncommercial"),
    "Available under Creative Commons Attribution-ShareAlike.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "Licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Share it under the terms of the GNU Lesser General Public License as published by the Free\n"
    "Software Foundation; either version 2.1 of the License, or any later version.": (
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "# SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: GPL-2.0-or-later": (
        ["MIT", "GPL-2.0-or-later"],
        "copyleft",
    ),
    "All rights reserved.": (["All-Rights-Reserved"], "reserved"),
    "All rights reserved. Released under ISC.": (
        ["All-Rights-Reserved", "ISC"],
        "permissive",
    ),
    "Licensed under the Example Community License.": (["Other"], "unknown"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "She studied at MIT and lost her driving licence under the bed.": ([], "none"),
    MIT: (["MIT"], "permissive"),
}


def test_detects_notices_embedded_in_text(spark):
    texts = [
        f"{generate_prose(1)}\n{notice}\n\n{generate_prose(2)}" for notice in NOTICES
    ]
    actual = sorted(scan_licenses(make_documents_df(spark, texts)).collect())
    assert [(row.licenses, row.license_category) for row in actual] == list(
        NOTICES.values()
    )


def test_rules_require_clause_order_and_proximity(spark):
    cases = [
        (
            [
                GRANT_CLAUSE,
                SOURCE_CLAUSE,
                BINARY_CLAUSE,
                NO_ENDORSEMENT_CLAUSE,
                WARRANTY_DISCLAIMER,
            ],
            ["BSD-3-Clause"],
        ),
        (
            [GRANT_CLAUSE, SOURCE_CLAUSE, BINARY_CLAUSE, WARRANTY_DISCLAIMER],
            ["BSD-2-Clause"],
        ),
        ([GRANT_CLAUSE, BINARY_CLAUSE, SOURCE_CLAUSE, WARRANTY_DISCLAIMER], []),
        ([GRANT_CLAUSE, SOURCE_CLAUSE, WARRANTY_DISCLAIMER], []),
        (
            [
                GRANT_CLAUSE,
                SOURCE_CLAUSE,
                generate_prose(1),
                BINARY_CLAUSE,
                WARRANTY_DISCLAIMER,
            ],
            [],
        ),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, ["\n".join(clauses) for clauses, _ in cases])
    )
    assert column(result_df, "licenses") == [licenses for _, licenses in cases]
