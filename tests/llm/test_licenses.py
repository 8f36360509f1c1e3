import math
import textwrap

import pytest

from newsloom.llm.license_templates import ALL_RIGHTS_RESERVED, common_templates
from newsloom.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_text,
    with_conflicting_columns,
)

MIT = "Released under the MIT License."
GPL = "SPDX-License-Identifier: GPL-3.0"


def files(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "doc_id long, path string, text string")


def test_files_inherit_from_the_nearest_license_file(spark, no_broadcasts):
    cases = {
        "a/LICENSE": (MIT, "MIT", "own", "a/LICENSE"),
        "a/x.py": ("print()", "MIT", "inherited", "a/LICENSE"),
        "/a//b/c/d.py": (None, "MIT", "inherited", "a/LICENSE"),
        "a/b/own.py": (f"# {GPL}\nprint()", "GPL-3.0", "own", "a/b/own.py"),
        "a/b/license.py": ("", "MIT", "inherited", "a/LICENSE"),
        "a/vendor/COPYING.txt": (GPL, "GPL-3.0", "own", "a/vendor/COPYING.txt"),
        "a/vendor/lib/y.c": ("int y;", "GPL-3.0", "inherited", "a/vendor/COPYING.txt"),
        "a/vendor2/z.c": ("int z;", "MIT", "inherited", "a/LICENSE"),
        "a/odd/licence.md": ("Ask us first.", UNRECOGNISED, "own", "a/odd/licence.md"),
        "a/odd/w.c": ("int w;", UNRECOGNISED, "inherited", "a/odd/licence.md"),
        "tie/LICENSE-1": (MIT, "MIT", "own", "tie/LICENSE-1"),
        "tie/LICENSE-2": (MIT, "MIT", "own", "tie/LICENSE-2"),
        "tie/t.c": ("", "MIT", "inherited", "tie/LICENSE-1"),
        "ab/free.txt": ("They lost their driving license.", None, "none", None),
        "top.txt": ("Licensed under the Wombat Terms.", None, "none", None),
        None: (MIT, "MIT", "own", None),
    }
    result_df = scan_licenses(
        files(spark, [(path, case[0]) for path, case in cases.items()])
    )
    actual = index_by_id(
        result_df.select("path", "license", "origin", "license_path"), "path"
    )
    assert actual == {path: (path, *case[1:]) for path, case in cases.items()}


def test_detects_wrapped_commented_and_embedded_notices(spark):
    # The copyright holder is fictional.
    header = "/*\n * Copyright (c) 2020 Example Works. All rights reserved.\n *\n{}\n */\n\nint x;"
    cases = [
        (header.format(textwrap.indent(textwrap.fill(text, 60), " * ")), spdx)
        for spdx, text in common_templates(spark).collect()
    ]
    cases += [
        (
            f"{generate_text(1, 50_000)}\nLicensed under CC BY-NC 4.0.\n{generate_text(2, 9)}",
            "CC-BY-NC-4.0",
        ),
        ("This project is licensed under the MIT license", "MIT"),
        ("© 2020 Example Works. All rights reserved.", ALL_RIGHTS_RESERVED),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    actual = index_by_id(
        scan_licenses(files(spark, [("f", text) for text, _ in cases]))
    )
    assert [actual[doc_id].license for doc_id in range(len(cases))] == [
        spdx for _, spdx in cases
    ]


def test_detects_license_name_standalone_or_after_copyright_holder(spark):
    # The copyright holders are fictional.
    cases = {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Creative Commons Attribution 4.0": "CC-BY-4.0",
        "Distributed under the GNU GPLv3": "GPL-3.0",
        "Copyright (c) 2020 Example. MIT License": "MIT",
        "# Copyright 2020 J. R. Example and Sons, Inc., Apache License, Version 2.0": "Apache-2.0",
        "© 2020 Example Software Works of Wombat Hill (CC BY-SA 4.0)": "CC-BY-SA-4.0",
        "Copyright 2020 Example Software Foundation": None,
    }
    actual = index_by_id(
        scan_licenses(files(spark, [("f", f"x = 1\n{text}\ny = 2") for text in cases]))
    )
    assert [actual[doc_id].license for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_custom_templates_match_without_licensing_phrase(spark):
    templates_df = spark.createDataFrame(
        [("W", "Wombat Terms 1.1")], ["license", "text"]
    )
    (row,) = scan_licenses(
        files(spark, [("f", "x = 1\nWOMBAT terms 1.1")]), templates_df
    ).collect()
    assert row.license == "W"


def test_similarity_is_the_tf_idf_cosine(spark):
    templates_df = spark.createDataFrame(
        [("A", "license a"), ("B", "license b")], ["license", "text"]
    )
    (row,) = scan_licenses(
        files(spark, [("f", "license a a")]), templates_df, 0.1
    ).collect()
    rare_idf = math.log(3 / 2) + 1
    unseen_idf = math.log(3) + 1
    sublinear_tf = math.log(2) + 1
    norm_product = math.hypot(1, rare_idf, rare_idf) * math.hypot(
        1, sublinear_tf * rare_idf, rare_idf, unseen_idf
    )
    assert row.license == "A"
    assert row.similarity == pytest.approx(
        (1 + sublinear_tf * rare_idf**2 + rare_idf**2) / norm_product
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "LICENSE", MIT),
        (1, "LICENSE", MIT),
        (None, "a/b", None),
        (None, None, None),
    ]
    files_df = spark.createDataFrame(rows, "doc_id long, path string, text string")
    actual = scan_licenses(
        with_conflicting_columns(files_df, "license", "folder", "own", "notices")
    ).collect()
    assert sorted(row.origin for row in actual) == ["inherited", "none", "own", "own"]


def test_handles_empty_input(spark):
    assert scan_licenses(files(spark, [])).count() == 0
