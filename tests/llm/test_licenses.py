"""License scanner tests. Sample notices use public license wording with fictitious names and years."""

import random

import pytest
import regex

from giftferry.llm.license_rules import (
    NORMALISATION_RULES,
    RULES,
    SENTENCES,
    STATEMENTS,
    TERMS,
    any_of,
)
from giftferry.llm.licenses import SENTENCE_END, scan_licenses
from giftferry.llm.queries import license_findings
from giftferry.llm.spdx import CHAINED_OPERAND, TAG
from tests.llm.support import documents
from tests.support import assert_same_rows, read_rows, sample_dir

MIT = """Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD_HEADER = """/* Copyright 1999 Example, Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice.\n"
BSD_NON_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example, Inc. nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without permission.
"""
GPL = """# This program is free software; you can redistribute it and/or modify it under the terms of the GNU
# General Public License as published by the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
"""
CASES = {
    None: ([], "none"),
    "": ([], "none"),
    "Nothing legal under the sun.": ([], "none"),
    MIT: (["MIT"], "permissive"),
    BSD_HEADER + BSD_SOURCE + BSD_BINARY: (["BSD-2-Clause"], "permissive"),
    BSD_HEADER
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_NON_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_HEADER + BSD_BINARY + BSD_SOURCE: (["All-Rights-Reserved"], "proprietary"),
    BSD_HEADER
    + BSD_SOURCE
    + "Send us a postcard. "
    + BSD_BINARY: (["All-Rights-Reserved"], "proprietary"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    GPL.replace("GNU", "GNU Lesser").replace("version 2", "version 2.1"): (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: AGPL-3.0-only": (["AGPL-3.0-only"], "copyleft"),
    "Released under GPLv3": (["GPL-3.0-only"], "copyleft"),
    "// SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: Zlib OR Apache-2.0 OR MIT": (
        ["Apache-2.0", "MIT", "Zlib"],
        "permissive",
    ),
    "// SPDX-License-Identifier: GPL-2.0 OR MPL-1.1": (
        ["GPL-2.0-only", "MPL-1.1"],
        "copyleft",
    ),
    "Available under Apache 2.0 or the GPL.": (["Apache-2.0", "GPL"], "copyleft"),
    "Released under version 2 of the GPL or any later one.": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "Example licenses this file\n# to You under the Apache License, Version 2.0": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Apache License\n   Version 2.0, January 2004": (["Apache-2.0"], "permissive"),
    "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": (
        ["LGPL-3.0-only"],
        "copyleft",
    ),
    "Use of this source code is governed by a BSD-style license.": (
        ["BSD"],
        "permissive",
    ),
    "Distributed under the 3-clause BSD license.": (["BSD-3-Clause"], "permissive"),
    "You may copy, distribute and/or modify this document under the GNU Free Documentation License, Version 1.3.": (
        ["GFDL-1.3"],
        "copyleft",
    ),
    "Licensed under the EUPL-1.2. The data is available under the Open Database License.": (
        ["EUPL-1.2", "ODbL"],
        "copyleft",
    ),
    "Staging is subject to artistic choices under review.": ([], "none"),
    "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licensed under CC BY-NC-SA 4.0.": (["CC-BY-NC-SA-4.0"], "non_commercial"),
    "Shared under a Creative Commons Attribution-NoDerivs 3.0 licence.": (
        ["CC-BY-ND-3.0"],
        "no_derivatives",
    ),
    "See https://creativecommons.org/licenses/by/4.0/": (["CC-BY-4.0"], "permissive"),
    "RELEASED  UNDER THE MIT LICENCE! Licensed under CC BY-NC 4.0. Released under the MIT License.": (
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    ),
    "This work is dedicated to the public domain.": (
        ["Public-Domain"],
        "public_domain",
    ),
    "© 2021 Someone. All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "Alle Rechte vorbehalten.": (["All-Rights-Reserved"], "proprietary"),
    "Todos los derechos reservados.": (["All-Rights-Reserved"], "proprietary"),
    "TOUS DROITS RÉSERVÉS": (["All-Rights-Reserved"], "proprietary"),
    "Sooner or later they will understand.": ([], "none"),
    "Released under the GPL. Version 3 runs under any system.": (["GPL"], "copyleft"),
    "Licensed under the Example License 2.0.": ([], "unknown"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "The Apache License is popular.": ([], "unknown"),
    "This text is governed by CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    "This file is covered by the GPL.": (["GPL"], "copyleft"),
    "SPDX-License-Identifier: GPL-2.0-only OR GPL-3.0-only": (
        ["GPL-2.0-only", "GPL-3.0-only"],
        "copyleft",
    ),
    "SPDX-License-Identifier: Apache-2.0 OR GPL-2.0": (
        ["Apache-2.0", "GPL-2.0-only"],
        "copyleft",
    ),
    "SPDX-License-Identifier: (Apache-2.0 WITH LLVM-exception) OR MIT\nint x;": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "SPDX-License-Identifier: MIT AND LicenseRef-Example AND GPL-3.0-only": (
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    "SPDX-License-Identifier: (Example-1.0 or CC-BY-NC-4.0)": (
        ["CC-BY-NC-4.0"],
        "non_commercial",
    ),
    "SPDX-License-Identifier: LicenseRef-Example": ([], "unknown"),
    "Licensed under the terms and conditions of either the Apache License, Version 2.0, or the Mozilla Public License,"
    " Version 2.0, or, at your option, the GNU GPL v3.": (
        ["Apache-2.0", "GPL-3.0-only", "MPL-2.0"],
        "copyleft",
    ),
    "This book was published under contract with MIT Press. All rights reserved.": (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    "Funding was provided under a grant from MIT.": ([], "none"),
    "It was published under the MIT Press imprint.": ([], "none"),
    "It isn't licensed under the MIT License.": ([], "unknown"),
    "It may not be freely distributed under the GPL, and was never placed in the public domain.": (
        [],
        "none",
    ),
    "Licensed under the MIT License, which is distinct from the GPL.": (
        ["MIT"],
        "permissive",
    ),
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nYou have permission to link or combine any covered work"
    " with a work licensed under version 3 of the GNU Affero General Public License.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "1. This LICENSE AGREEMENT is between the Python Software Foundation and you. It does not govern material that was"
    " previously distributed under the GNU General Public License.": (
        ["PSF-2.0"],
        "permissive",
    ),
    "Licensed under " + "the " * 30_000 + "MIT License": (["MIT"], "permissive"),
    "Some words. " * 30_000
    + "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "under " * 30_000: ([], "none"),
}


@pytest.fixture(scope="module")
def findings(spark):
    return {
        row.doc_id: row.license
        for row in scan_licenses(documents(spark, enumerate(CASES))).collect()
    }


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_licenses_and_terms(findings, case):
    assert findings[case][:2] == list(CASES.values())[case]


def reference_license_scan(text):
    """Scan ``text`` for licenses in pure Python, without the keyword prefilter."""
    sequence = ""
    for sentence in regex.split(
        SENTENCE_END, regex.sub(CHAINED_OPERAND, rf"\g<0>\n\n{TAG}", text)
    ):
        normalised = (
            sentence.lower().replace("licenc", "licens").replace("©", " copyright ")
        )
        normalised = regex.sub(
            r"[^\p{L}\p{N}]+",
            " ",
            regex.sub(r"(?<=\d)\+", " or later ", f" {normalised} "),
        )
        for pattern, replacement in NORMALISATION_RULES.items():
            normalised = regex.sub(pattern, replacement.replace("$", "\\"), normalised)
        labels = ""
        for rest in regex.findall(f"(?<= ){any_of(STATEMENTS)}", normalised):
            while rest:
                matches = (
                    (name, regex.match(f"(?:{sentence_re}) ", rest))
                    for name, sentence_re in SENTENCES.items()
                )
                name, match = next(
                    (pair for pair in matches if pair[1]),
                    (None, regex.match(r"\S+ ", rest)),
                )
                labels, rest = (
                    labels + (f"<{name}>" if name else ""),
                    rest[match.end() :],
                )
        sequence += labels or "."
    licenses = set()
    for rule in RULES:
        if (rule_sequence := f"<{'><'.join(rule.sentences)}>") in sequence and not (
            rule.fallback and licenses
        ):
            sequence = sequence.replace(rule_sequence, ".")
            licenses.add(rule.license)
    return sorted(licenses)


def test_spliced_notices_match_reference_with_and_without_keyword_prefilter(spark):
    rng = random.Random(10)
    notices = [text.split(" ") for text in CASES if text and len(text) < 2000]

    def sample_fragment():
        words = rng.choice(notices)
        return " ".join(words[rng.choice([0, rng.randrange(len(words))]) :])

    texts = [
        " ".join(sample_fragment() for _ in range(rng.randint(1, 3)))
        for _ in range(400)
    ]
    rows = scan_licenses(
        scan_licenses(documents(spark, enumerate(texts))), into="ungated", keywords=[""]
    ).collect()
    assert [row.license for row in rows] == [row.ungated for row in rows]
    assert [row.license.licenses for row in rows] == [
        reference_license_scan(row.text) for row in rows
    ]


def test_spdx_expression_resolves_to_least_restrictive_terms(spark):
    rng = random.Random(3)
    ranking = [*TERMS, "unknown"]
    operands = {
        "CC0-1.0": "public_domain",
        "Apache-2.0 WITH LLVM-exception": "permissive",
        "GPL-2.0+": "copyleft",
        "CC-BY-NC-4.0": "non_commercial",
        "LicenseRef-Example": "unknown",
    }

    def generate_expression(depth):
        """Return a random SPDX expression, its top-level operator, and the license sets that satisfy it."""
        if not depth or rng.random() < 0.2:
            return (operand := rng.choice(list(operands))), None, [{operand}]
        parts = generate_expression(depth - 1), generate_expression(depth - 1)
        if rng.random() < 0.5:
            return (
                " OR ".join(text for text, _, _ in parts),
                "OR",
                parts[0][2] + parts[1][2],
            )
        conjunction = " AND ".join(
            f"({text})" if operator == "OR" else text for text, operator, _ in parts
        )
        return (
            conjunction,
            "AND",
            [left | right for left in parts[0][2] for right in parts[1][2]],
        )

    expressions = [generate_expression(4) for _ in range(150)]
    docs = documents(
        spark, enumerate(f"/* {TAG} {text} */ Or else." for text, _, _ in expressions)
    )
    for row in scan_licenses(docs).collect():
        text, _, choices = expressions[row.doc_id]
        least_restrictive_rank = min(
            max(ranking.index(operands[name]) for name in choice) for choice in choices
        )
        assert row.license.spdx == [(text, ranking[least_restrictive_rank])]
        assert len(row.license.licenses) == len(
            set().union(*choices) - {"LicenseRef-Example"}
        )


def test_malformed_duplicate_and_very_long_spdx_expressions(spark):
    cases = {
        None: [],
        f"{TAG}\nMIT": [],
        f"{TAG} MIT.\n{TAG} MIT\n{TAG} GPL-3.0-only OR": ["permissive", "copyleft"],
        f"{TAG} Zlib AND ((GPL-3.0-only or CC0-1.0": ["permissive"],
        f"{TAG} MIT)) AND GPL-3.0-only": ["copyleft"],
        f"{TAG} {'GPL-3.0-only OR ' * 3000}MIT": ["permissive"],
    }
    actual = {
        row.doc_id: row.license.spdx
        for row in scan_licenses(documents(spark, enumerate(cases))).collect()
    }
    assert [
        [expression.terms for expression in actual[n]] for n in range(len(cases))
    ] == list(cases.values())


def test_sentences_are_reported_in_order(findings):
    assert findings[list(CASES).index(MIT)].sentences == [
        "COPYRIGHT",
        "MIT_PERMISSION",
        "MIT_NOTICE",
    ]


def test_every_rule_is_reachable():
    for index, rule in enumerate(RULES):
        assert set(rule.sentences) <= set(SENTENCES)
        assert not any(
            rule.sentences[: len(earlier.sentences)] == earlier.sentences
            for earlier in RULES[:index]
        )


def test_duplicate_rows_column_name_collision_and_empty_input(spark):
    docs = documents(spark, [(None, MIT), (None, MIT)])
    scanned_df = scan_licenses(docs, into="found")
    assert scanned_df.columns == docs.columns
    assert [row.found.licenses for row in scanned_df.collect()] == [["MIT"], ["MIT"]]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark):
    licenses_by_line = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    data_dir = sample_dir("sf0.01")
    docs = read_rows(data_dir / "documents.parquet")
    result_df = license_findings(spark, str(data_dir))
    expected = [
        (
            doc["doc_id"],
            *(name for line, name in licenses_by_line.items() if line in doc["text"]),
        )
        for doc in docs
    ]
    assert_same_rows(
        [(row.doc_id, *row.licenses) for row in result_df.collect()], expected
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
