import math
import random
from collections import Counter
from textwrap import fill

import pytest

from forecourt.llm.license_templates import build_notice_templates, read_templates
from forecourt.llm.licenses import match_licenses, scan_licenses
from forecourt.runtime.frames import create_local_df
from tests.llm.corpora import random_text, with_clashing_columns
from tests.support import assert_same_rows, tuples

COLUMNS = "path string, text string"

# Synthetic notices, mapped to the expected license.
NOTICES = {
    "# Copyright 2020 Ana. All rights reserved.\n# Licensed under the Apache License,\n"
    "# Version 2.0\nimport os": "Apache-2.0",
    "This software is released under the MIT licence.": "MIT",
    "// SPDX-License-Identifier: BSD-3-Clause\nint x;": "BSD-3-Clause",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Distributed under the GNU General Public License, version 2.": "GPL-2.0",
    "   GNU GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007": "GPL-3.0",
    "All rights reserved.\nRedistribution and use in source and binary forms, with or\n"
    "without modification, are allowed.": "BSD",
    "LICENSED UNDER CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "(c) 2021 Ana. All rights reserved.": "proprietary",
    "This work is licensed under the terms of the Frobnicate license.": None,
    "She got her driving license while she studied at MIT in spring.": None,
    "": None,
}


@pytest.mark.parametrize("least_score", [0.01, 0.65, 0.9])
def test_cosine_similarity_matches_reference_tfidf(spark, least_score):
    templates = [
        ("a", "red red green"),
        ("a", "red"),
        ("b", "green blue"),
        ("c", "blue gold gold"),
    ]
    passages = list(
        enumerate(["red green green", "gold blue pink", "pink", "blue green"])
    )

    def compute_tfidf(text):
        def idf(term):
            return 1 + math.log(
                4 / (1 + len({name for name, body in templates if term in body}))
            )

        counts = Counter(text.split())
        weights = {term: (1 + math.log(n)) * idf(term) for term, n in counts.items()}
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(text):
        vector = compute_tfidf(text)
        return max(
            (
                sum(
                    weight * vector.get(term, 0)
                    for term, weight in compute_tfidf(template).items()
                ),
                name,
            )
            for name, template in templates
        )

    matches_df = match_licenses(
        create_local_df(spark, passages, "passage int, text string"),
        create_local_df(spark, templates, "license string, text string"),
        least_score,
    )
    best_matches = (
        (passage_id, *find_best_match(text)) for passage_id, text in passages
    )
    assert sorted(tuples(matches_df)) == [
        (passage_id, name, pytest.approx(score, abs=1e-6))
        for passage_id, score, name in best_matches
        if score >= least_score
    ]


def test_detects_notices_anywhere_in_text(spark):
    files = [
        (notice, f"{random_text(1, 5000)}\n{notice}\n{random_text(2, 50)}")
        for notice in NOTICES
    ]
    scanned_df = scan_licenses(create_local_df(spark, files, COLUMNS))
    assert dict(tuples(scanned_df.select("path", "license"))) == NOTICES


def test_short_notice_overrides_directory_license(spark):
    files = [
        ("a/LICENSE", "MIT License", "MIT"),
        (
            "a/x.md",
            f"{random_text(1, 80)}\nReleased under the CC BY-NC 4.0",
            "CC-BY-NC-4.0",
        ),
        ("b/y.md", "CC BY-SA 4.0", "CC-BY-SA-4.0"),
    ]
    scanned_df = scan_licenses(
        create_local_df(spark, [row[:2] for row in files], COLUMNS)
    )
    result_df = scanned_df.select(
        "path", "text", "license", "license_score", "license_inherited"
    )
    assert_same_rows(result_df, [(*row, 1.0, False) for row in files])


def test_single_word_license_name_requires_license_context(spark):
    files = [
        ("a/LICENSE", "MIT", "MIT"),
        ("b/de.txt", "Mit oder ohne Zucker?\nMit.", None),
        ("b/states.txt", "NC\nOH\nND", None),
        ("b/x.md", "## License\nMIT", "MIT"),
        ("b/y.md", "License: Unlicense", "Unlicense"),
    ]
    scanned_df = scan_licenses(
        create_local_df(spark, [row[:2] for row in files], COLUMNS)
    )
    assert_same_rows(scanned_df.select("path", "text", "license"), files)


def test_wrapped_notice_is_scored_from_first_line(spark):
    header = (
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n"
        " * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
        " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */\nint x;"
    )
    scanned_df = scan_licenses(create_local_df(spark, [("x.c", header)], COLUMNS))
    assert scanned_df.first()["license"] == "MPL-2.0"


@pytest.mark.parametrize("least_score", [0.3, 0.7, 1.0])
def test_scan_matches_brute_force_scoring_of_line_windows(spark, least_score):
    templates_df = build_notice_templates(spark).filter(
        "license NOT IN ('BSD', 'proprietary')"
    )
    rng, files, windows = random.Random(1), [], []
    # Add noise to each notice by randomly dropping, repeating or inserting words.
    for notice_id, (_, notice) in enumerate(sorted(tuples(templates_df))):
        words = []
        for word in notice.replace(".\n", " ").replace(". ", " ").split():
            words += rng.choice([[word]] * 9 + [[], [word] * 3, [word, "zebra"]])
        wrapped = fill(" ".join(words), rng.choice([15, 40, 200]))
        lines = ["import os", *wrapped.split("\n"), "print the answer"]
        path = f"{notice_id}/LICENSE"
        files.append((path, "\n".join(lines)))
        windows.append((path, " ".join(lines)))
        for length in (1, 2, 4, 12, 28):
            for i in range(len(lines)):
                windows.append(
                    (f"{path} {length} {i}", " ".join(lines[i : i + length]))
                )
    passages_df = create_local_df(spark, windows, "passage string, text string")
    best_scores = {}
    for passage, _, score in tuples(
        match_licenses(passages_df, templates_df, least_score)
    ):
        path = passage.split()[0]
        best_scores[path] = max(score, best_scores.get(path, 0))
    scanned_df = scan_licenses(
        create_local_df(spark, files, COLUMNS), templates_df, least_score
    )
    assert (
        best_scores
        and dict(tuples(scanned_df.select("path", "license_score").dropna()))
        == best_scores
    )


def test_distinguishes_unnamed_licenses_by_full_text(spark):
    texts = dict(tuples(build_notice_templates(spark).filter("length(text) > 500")))
    assert {"BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"} <= set(texts)
    files = []
    for name, text in texts.items():
        # The copyright holder is fictional.
        terms = " ".join(text.split()).replace(
            "the copyright holder", "Ana's Tool Work"
        )
        for width in (60, 78, 10_000):
            comment = fill(terms, width, initial_indent=" * ", subsequent_indent=" * ")
            header = f"/* Copyright 2020 Ana. All rights reserved.\n{comment}\n */"
            files.append((f"{name}/{width}/LICENSE", header, name, False))
            files.append(
                (f"{name}/{width}.c", f"{header}\n{random_text(3, 400)}", name, False)
            )
    scanned_df = scan_licenses(
        create_local_df(spark, [row[:2] for row in files], COLUMNS)
    )
    assert_same_rows(
        scanned_df.select("path", "text", "license", "license_inherited"), files
    )


def test_files_inherit_from_nearest_license_file(spark, any_scale):
    mit = "MIT License"
    gpl = "GNU General Public License\nVersion 3"
    files = [
        ("a/LICENSE", mit, "MIT", "a/LICENSE", False),
        ("a/src/deep/er/x.py", "x = 1", "MIT", "a/LICENSE", True),
        ("a/src/deep/er/x.py", "x = 1", "MIT", "a/LICENSE", True),
        (
            "a/src/own.py",
            "Released under the ISC License",
            "ISC",
            "a/src/own.py",
            False,
        ),
        ("a/src/license.py", None, "MIT", "a/LICENSE", True),
        ("a/vendor/COPYING.txt", gpl, "GPL-3.0", "a/vendor/COPYING.txt", False),
        ("a/vendor/lib/y.c", "", "GPL-3.0", "a/vendor/COPYING.txt", True),
        ("a/vendored/z.c", "", "MIT", "a/LICENSE", True),
        ("a/odd/LICENCE", None, "unknown", "a/odd/LICENCE", False),
        ("a/odd/w.c", "", "unknown", "a/odd/LICENCE", True),
        ("tie/LICENSE-1", mit, "MIT", "tie/LICENSE-1", False),
        ("tie/LICENSE-2", "ISC License", "ISC", "tie/LICENSE-2", False),
        ("tie/v.c", "", "ISC", "tie/LICENSE-2", True),
        ("two/COPYING", "All rights reserved", "proprietary", "two/COPYING", False),
        ("two/LICENSE", "The MIT License", "MIT", "two/LICENSE", False),
        ("two/u.c", "", "MIT", "two/LICENSE", True),
        ("ab/x.py", "x = 1", None, None, None),
        ("top.py", "", None, None, None),
        (None, mit, "MIT", None, False),
        (None, None, None, None, None),
    ]
    files_df = with_clashing_columns(
        create_local_df(spark, [row[:2] for row in files], COLUMNS)
    )
    columns = "path", "text", "license", "license_path", "license_inherited", "_own"
    assert_same_rows(
        scan_licenses(files_df).select(*columns), [(*row, "own") for row in files]
    )


def test_full_license_file_matches_template_loaded_from_directory(spark, tmp_path):
    terms = random_text("house rules", 300)
    (tmp_path / "House-1.0.txt").write_text(terms)
    files_df = create_local_df(
        spark, [("LICENSE", f"Copyright Ana\n{terms}"), ("r/x.py", "")], COLUMNS
    )
    scanned_df = scan_licenses(files_df, read_templates(spark, str(tmp_path)))
    assert tuples(scanned_df.select("license")) == [("House-1.0",)] * 2


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(create_local_df(spark, [], COLUMNS)).collect() == []
