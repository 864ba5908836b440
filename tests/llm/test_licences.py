"""All files and copyright holders in this module are synthetic test data."""

import math
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from signalsift.llm.licence_templates import (
    PROPRIETARY,
    LICENCE_TEXTS,
    built_in_templates,
)
from signalsift.llm.licences import UNRECOGNISED, scan_licences
from signalsift.sources.tables import create_results_table
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, PROSE, assert_scalable_jvm_plan


def create_files_df(spark, entries):
    rows = (
        {"doc_id": doc_id, "path": path, "text": text}
        for doc_id, (path, text) in enumerate(entries)
    )
    return create_results_table(spark, rows, "doc_id long, path string, text string")


def reference_best_match(text, templates):
    def count_terms(passage):
        words = re.findall(
            r"[a-z]+|[0-9]+(?:\.[0-9]+)*", passage.lower().replace("licence", "license")
        )
        return Counter([*words, *zip(words, words[1:])])

    doc_freq = Counter(
        term
        for _, term in {
            (name, term)
            for name, template in templates
            for term in count_terms(template)
        }
    )
    num_licences = len({name for name, _ in templates})

    def compute_unit_tfidf(passage):
        vector = {
            t: (1 + math.log(n)) * math.log1p(num_licences / doc_freq.get(t, 1))
            for t, n in count_terms(passage).items()
        }
        return {
            term: weight / math.hypot(*vector.values())
            for term, weight in vector.items()
        }

    text_vector = compute_unit_tfidf(text)
    return max(
        (
            sum(
                text_vector.get(t, 0) * w
                for t, w in compute_unit_tfidf(template).items()
            ),
            name,
        )
        for name, template in templates
    )


def test_notices_are_scored_by_cosine_similarity_to_closest_template(spark):
    notices = {
        "This project is released under the MIT licence": "MIT",
        "Distributed under the GNU General Public License, version 2.": "GPL-2.0",
        "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "Content licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Content licensed under CC BY 4.0": "CC-BY-4.0",
        "Copyright (c) 2020 Acme. All rights reserved.": PROPRIETARY,
        "Licensed under the Frobnicator License": None,
        "They lost their driving licence under the bridge": None,
    }
    result_df = scan_licences(
        create_files_df(spark, [("a.txt", text) for text in notices])
    )
    assert_scalable_jvm_plan(result_df)
    for row, (text, licence) in zip(
        sorted(result_df.collect()), notices.items(), strict=True
    ):
        similarity, best_match = reference_best_match(text, built_in_templates())
        assert (
            row.licence == licence == (best_match if similarity >= 0.6 else None)
        ), text
        assert row.similarity == (licence and pytest.approx(similarity, abs=1e-6))


def test_notices_are_found_inside_longer_lines(spark):
    notices = {
        "Copyright 2020 Jane Doe. Released under the MIT License.": "MIT",
        "This source code is licensed under the MIT license found in the LICENSE file in the root directory": "MIT",
        "Copyright (c) Acme Corporation. All rights reserved.\n"
        "Licensed under the MIT License. See License.txt in the project root for license information.": "MIT",
        "Last edited on 3 May. Text is available under the Creative Commons Attribution-ShareAlike License 4.0; "
        "additional terms may apply. By using this site, you agree to the Terms of Use.": "CC-BY-SA-4.0",
        "Home | About | Photos by Jane Doe, CC BY-NC-SA 4.0 | Contact | Imprint": "CC-BY-NC-SA-4.0",
        f"# {PROSE} under the GNU Lesser General\n# Public Licence, version 3 {PROSE}": "LGPL-3.0",
        f"{LONG_TEXT} released under the ISC License {LONG_TEXT}": "ISC",
        "This project is released under the ISC licence\n\nIts logo is from a set with an MIT License, we hear": "ISC",
        f"{PROSE} This work is licensed under the Frobnicator License, Version 2.0 {PROSE}": None,
        f"{PROSE} They lost their driving licence, and a book on copyright and the public domain {PROSE}": None,
        **{
            f"{PROSE[:-1]} {text.rstrip('.')} {PROSE * 200}": licence
            for licence, text in LICENCE_TEXTS
        },
    }
    rows = sorted(
        scan_licences(
            create_files_df(spark, [("a.txt", text) for text in notices])
        ).collect()
    )
    assert [row.licence for row in rows] == list(notices.values())
    assert {row.similarity for row in rows[-len(LICENCE_TEXTS) :]} == {1.0}


def test_recognises_standard_headers_in_comments_or_after_long_text(spark):
    def wrap_in_comment(licence_text):
        header = textwrap.fill(
            licence_text, 72, initial_indent=" * ", subsequent_indent=" * "
        )
        return f"/* Copyright 2021 Acme. All rights reserved.\n *\n{header}\n */\nint main() {{ return 0; }}"

    texts = [
        *(wrap_in_comment(text) for _, text in LICENCE_TEXTS),
        f"{LONG_TEXT}\nReleased under the ISC License.",
    ]
    rows = sorted(
        scan_licences(
            create_files_df(spark, [("main.c", text) for text in texts])
        ).collect()
    )
    assert [row.licence for row in rows] == [
        *(licence for licence, _ in LICENCE_TEXTS),
        "ISC",
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_file_inherits_from_nearest_ancestor_with_licence_file(spark):
    cases = {
        ("repo/LICENSE", "MIT License"): ("MIT", "licence_file", "repo/LICENSE"),
        ("repo/a/b/c/deep.txt", PROSE): ("MIT", "inherited", "repo/LICENSE"),
        ("repo/vendor/COPYING.txt", "GNU GPL v3"): (
            "GPL-3.0",
            "licence_file",
            "repo/vendor/COPYING.txt",
        ),
        ("/repo//./vendor/x/y.c", None): (
            "GPL-3.0",
            "inherited",
            "repo/vendor/COPYING.txt",
        ),
        ("repo/vendor/own.c", "License: ISC"): ("ISC", "header", "repo/vendor/own.c"),
        ("repo/vendored/license.py", ""): ("MIT", "inherited", "repo/LICENSE"),
        ("repo/odd/licence.md", "Ask us."): (
            UNRECOGNISED,
            "licence_file",
            "repo/odd/licence.md",
        ),
        ("repo/odd/z.txt", PROSE): (UNRECOGNISED, "inherited", "repo/odd/licence.md"),
        ("other/z.txt", PROSE): (None, "none", None),
        ("", PROSE): (None, "none", None),
        (None, "MIT License"): ("MIT", "header", None),
        (None, None): (None, "none", None),
    }
    rows = sorted(scan_licences(create_files_df(spark, cases)).collect())
    assert (
        dict(
            zip(
                cases,
                ((row.licence, row.origin, row.licence_path) for row in rows),
                strict=True,
            )
        )
        == cases
    )


def test_edge_case_rows_inherit_root_licence_and_ties_break_by_name_descending(
    odd_documents, no_documents
):
    path = when(col("text") == PROSE, "LICENSE").otherwise(col("source"))
    rows = scan_licences(
        odd_documents.withColumn("path", path), [("first", PROSE), ("second", PROSE)]
    ).collect()
    expected = ((row["doc_id"], row["source"] and "second") for row in EDGE_CASE_ROWS)
    assert Counter((row.doc_id, row.licence) for row in rows) == Counter(expected)
    assert scan_licences(no_documents, path_col="source").collect() == []
