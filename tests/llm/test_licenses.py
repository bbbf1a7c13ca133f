"""Tests for license matching and inheritance, using a synthetic file tree and notices."""

import math
import textwrap

import pytest

from quintal.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from quintal.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpora import prose, with_conflicting_columns


def run_license_scan(spark, rows, **options):
    files_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, path string, text string")
    )
    return scan_licenses(files_df, **options).collect()


def wrap_license_text(license_id, prefix=""):
    longest = max((text for name, text in TEMPLATES if name == license_id), key=len)
    return textwrap.indent(textwrap.fill(longest, 72), prefix)


def test_notices_take_precedence_and_other_files_inherit_from_nearest_directory(spark):
    copyright_notice = "Copyright (c) 2021 Example Makers. All rights reserved."
    filler = "\n".join(prose(n) for n in range(3000))
    cases = [
        (
            1,
            "a/LICENSE",
            f"{copyright_notice}\n\n{wrap_license_text('MIT')}",
            ("MIT", "license_file", 1),
        ),
        (2, "a/x/y/deep.py", prose(1), ("MIT", "inherited", 1)),
        (
            3,
            "a/v/COPYING.txt",
            wrap_license_text("BSD-3-Clause"),
            ("BSD-3-Clause", "license_file", 3),
        ),
        (4, "/a//v/z/lib.c", None, ("BSD-3-Clause", "inherited", 3)),
        (
            5,
            "a/v/own.py",
            f"{wrap_license_text('Apache-2.0', '# ')}\nx = 1",
            ("Apache-2.0", "notice", 5),
        ),
        (6, "a/gnu.c", wrap_license_text("GPL-2.0", " * "), ("GPL-2.0", "notice", 6)),
        (7, "a/w/LICENCE.md", "Ask us first.", (UNRECOGNISED, "license_file", 7)),
        (8, "a/w/secret.txt", "", (UNRECOGNISED, "inherited", 7)),
        (
            9,
            "ab/license.py",
            "Who lost a fishing license under the bridge?",
            (None, None, None),
        ),
        (
            10,
            None,
            f"{filler}\nLicensed under CC BY-NC 4.0.",
            ("CC-BY-NC-4.0", "notice", 10),
        ),
        (11, None, prose(2), (None, None, None)),
        (12, "a/closed.txt", copyright_notice, (ALL_RIGHTS_RESERVED, "notice", 12)),
        (
            13,
            "b/LICENSE-MIT",
            "Released under the MIT License.",
            ("MIT", "license_file", 13),
        ),
        (
            14,
            "b/LICENSE-ISC",
            "Released under the ISC License.",
            ("ISC", "license_file", 14),
        ),
        (15, "b/tie.txt", prose(3), ("ISC", "inherited", 14)),
        (15, "b/tie.txt", prose(3), ("ISC", "inherited", 14)),
        (
            16,
            "c.rs",
            "// SPDX-License-Identifier: LGPL-2.1",
            ("LGPL-2.1", "notice", 16),
        ),
    ]
    actual = run_license_scan(
        spark,
        [case[:3] for case in cases] + [(None, "LICENSE", wrap_license_text("ISC"))],
    )
    assert sorted(
        (row.doc_id, (row.license, row.origin, row.license_doc_id)) for row in actual
    ) == [(case[0], case[3]) for case in cases]


def test_all_templates_match_fully_regardless_of_wrapping(spark):
    code = "\n".join(f"value_{n} = compute({n})" for n in range(12))
    layouts = [
        ("", "", ""),
        (f"{code}\n", "# ", f"\n{code}"),
        (f"{code}\n/*\n", " * ", f"\n */\n{code}"),
        (f"{code}\n/*", "   ", f" */\n{code}"),
        (f"{prose(1)}\n", "", f"\n\n{prose(2)}"),
        (
            "// Copyright 2020 Someone. All rights reserved.\n//\n",
            "// ",
            f"\n//\n// {prose(3)}",
        ),
    ]
    cases = [
        (
            license_id,
            before + textwrap.indent(textwrap.fill(text, width), prefix) + after,
        )
        for license_id, text in TEMPLATES
        for width in (max(27, *map(len, text.split())), 72)
        for before, prefix, after in layouts
    ]
    actual = sorted(
        run_license_scan(spark, [(n, None, text) for n, (_, text) in enumerate(cases)])
    )
    assert [(row.license, row.cosine) for row in actual] == [
        (license_id, 1) for license_id, _ in cases
    ]


def test_wrapped_notice_in_prose_includes_last_line(spark):
    text = f"{prose(1)}\nThis work is licensed under\nCC BY-NC 4.0.\n{prose(2)}"
    assert [row.license for row in run_license_scan(spark, [(1, "a.txt", text)])] == [
        "CC-BY-NC-4.0"
    ]


def test_cosine_similarity_uses_tf_idf_vectors(spark):
    templates_df = spark.createDataFrame(
        [("A", "license alpha"), ("B", "license beta"), ("C", None)],
        "license string, text string",
    )
    rows = [(1, "LICENSE", "License alpha alpha other"), (2, "d/e", "")]
    license_row, child_row = sorted(
        run_license_scan(spark, rows, templates=templates_df, min_cosine=0.5)
    )
    common_idf, rare_idf, unseen_idf = (
        math.log(3 / (1 + doc_freq)) + 1 for doc_freq in (2, 1, 0)
    )
    alpha_weight = (1 + math.log(2)) * rare_idf
    norm_product = math.hypot(common_idf, alpha_weight, unseen_idf) * math.hypot(
        common_idf, rare_idf
    )
    assert license_row.cosine == pytest.approx(
        (common_idf**2 + alpha_weight * rare_idf) / norm_product
    )
    assert (license_row.license, child_row.license, child_row.origin) == (
        "A",
        "A",
        "inherited",
    )


def test_empty_input_returns_no_results(spark):
    assert run_license_scan(spark, []) == []


def test_license_file_title_takes_precedence_over_quoted_licenses(spark):
    # Synthetic, abridged license files.
    bundled_notice = (
        "\n\nBundled code:\nLicensed under the Apache License, Version 2.0."
    )
    rows = [
        (
            1,
            f"\n  GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007{bundled_notice}",
            "a/COPYING",
        ),
        (
            2,
            "GNU LESSER GENERAL PUBLIC LICENSE\r\nVersion 2.1, February 1999",
            "b/COPYING.LIB",
        ),
        (
            3,
            f"BSD 3-Clause License\n\nCopyright (c) 2020, Someone{bundled_notice}",
            "c/LICENSE.BSD",
        ),
        (4, "GNU GENERAL PUBLIC LICENSE\nVersion 9, March 2099", "d/COPYING"),
        (5, f"All rights reserved.{bundled_notice}", "e/LICENSE"),
        (6, "No notice here.", "a/src/main.c"),
    ]
    files_df = spark.createDataFrame(rows, "doc_id long, text string, path string")
    assert [row.license for row in sorted(scan_licenses(files_df).collect())] == [
        "GPL-3.0",
        "LGPL-2.1",
        "BSD-3-Clause",
        "NOASSERTION",
        "Apache-2.0",
        "GPL-3.0",
    ]
