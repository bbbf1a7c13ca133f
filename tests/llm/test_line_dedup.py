"""Tests for suffix array construction and line deduplication against brute force."""

import os
import random
from collections import Counter

import pytest

from quintal.llm import line_dedup
from quintal.llm.suffix_array import build_suffix_array
from tests.llm.corpora import documents, normalize_rows, make_edge_case_rows, prose


def brute_force_dedup(rows, min_lines, min_chars, min_copies):
    """Check every run of lines and remove repeats that meet a length or frequency threshold."""
    seen, result = set(), {}
    line_counts = Counter(
        line.strip(" \t\r") for _, text in set(rows) for line in text.split("\n")
    )
    for doc_id, text in sorted(set(rows)):
        lines = text.split("\n")
        non_blank = [
            (n, line.strip(" \t\r"))
            for n, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        duplicate_indices = set()
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                run = tuple(line for _, line in non_blank[start:end])
                is_long = len(run) >= min_lines or sum(map(len, run)) >= min_chars
                if run in seen and (
                    is_long or max(map(line_counts.get, run)) >= min_copies
                ):
                    duplicate_indices.update(range(start, end))
                seen.add(run)
        removed_line_numbers = {non_blank[i][0] for i in duplicate_indices}
        for i in duplicate_indices & {i - 1 for i in duplicate_indices}:
            removed_line_numbers.update(range(non_blank[i][0], non_blank[i + 1][0]))
        result[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_line_numbers
        )
    return result


def test_suffix_array_is_sorted_with_correct_lcp(spark):
    rng = random.Random(2)
    base = [rng.randrange(3) for _ in range(13)]
    sequences = dict(enumerate([base, base, base[2:] + [5], [1] * 9, [7], []]))
    df = spark.createDataFrame(
        list(sequences.items()), "sequence_id long, symbols array<long>"
    )
    rows = build_suffix_array(df, head_symbols=2).orderBy("slot").collect()
    suffixes = [sequences[row.sequence_id][row.offset :] for row in rows]
    assert suffixes == sorted(
        seq[i:] for seq in sequences.values() for i in range(len(seq))
    )
    assert [row.slot for row in rows] == list(range(1, len(rows) + 1))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    assert [row.lcp for row in rows] == expected_lcp


# These thresholds mark nearly all, some and none of the repeated lines as frequent, respectively.
@pytest.mark.parametrize("min_copies", [line_dedup.MIN_COPIES, 80, 10_000])
def test_matches_brute_force_across_suffix_array_blocks(spark, monkeypatch, min_copies):
    monkeypatch.setattr(line_dedup, "_BLOCK_SLOTS", 5)
    rng = random.Random(3)
    pool = [
        "a",
        "b",
        " a\r",
        "c",
        "medium one",
        "medium two",
        "a line that is long enough",
        "",
        " ",
    ]
    rows = [
        (
            n,
            "\n".join(
                rng.choice([*pool, f"u{n}.{i}"]) for i in range(rng.randrange(25))
            ),
        )
        for n in range(40)
    ]
    rows += [(100 + n, rows[n % 3][1]) for n in range(9)] + [(200, "x\n" * 6)]
    deduped_df = line_dedup.deduplicate_lines(documents(spark, rows), 3, 20, min_copies)
    assert {row.doc_id: row.text for row in deduped_df.collect()} == brute_force_dedup(
        rows, 3, 20, min_copies
    )


def test_removes_short_boilerplate_and_keeps_infrequent_repeats(spark):
    rows = [(n, f"Before {n}\nShare this page\nAfter {n}") for n in range(3)]
    infrequent_repeats = [(7, "Yes.\nSeven"), (8, "Eight\nYes."), (8, "Eight\nYes.")]
    deduped_df = line_dedup.drop_repeated_lines(
        documents(spark, rows + infrequent_repeats)
    )
    assert sorted(map(tuple, deduped_df.select("doc_id", "text").collect())) == [
        rows[0],
        (1, "Before 1\nAfter 1"),
        (2, "Before 2\nAfter 2"),
        *infrequent_repeats,
    ]


def test_removes_duplicate_passages_and_keeps_short_lines_and_edge_case_rows(spark):
    passage = prose(1, 60)
    rows = [
        (1, f"Intro\n{passage}\nMiddle\nThanks."),
        (2, f"Thanks.\nOther\n\n{passage}\nEnd"),
    ]
    rows += [(3, passage), *make_edge_case_rows()]
    actual = line_dedup.deduplicate_lines(documents(spark, rows)).collect()
    edited = {
        row.doc_id: (row.text, row.n_removed_lines)
        for row in actual
        if row.removed_runs
    }
    assert edited == {2: ("Thanks.\nOther\n\nEnd", 1), 3: ("", 1)}
    assert len(actual) == len(normalize_rows(rows))
    assert all(
        row.text == dict(rows)[row.doc_id] for row in actual if not row.removed_runs
    )
