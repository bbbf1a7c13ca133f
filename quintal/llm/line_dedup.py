"""Deduplicate repeated runs of lines using a suffix array over line ids.

A run is a sequence of consecutive lines in one document. It qualifies for deduplication if it has
at least ``min_lines`` lines or ``min_chars`` characters, or contains a line that occurs at least
``min_copies`` times in the corpus. This removes even short boilerplate, but keeps a "Thanks." that
happens to repeat once. A qualifying run is removed if it also occurs earlier, ordered by doc_id and
then by line. The first occurrence of each line is always kept. Only DataFrame functions are used.

Texts are split on line feeds, and lines are compared after trimming spaces, tabs and carriage
returns. Blank lines neither break a run nor count towards its length, and are removed only when
inside a removed run.

Edge cases: documents are read as described in ``quintal.llm.documents``, so duplicate rows count as
one document and receive the same edits. Null and empty texts are unchanged. Texts of any length are
searched in full, including for repeats within the same text. Empty input produces no rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    explode,
    flatten,
    floor,
    inline,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zip_with,
)

from quintal.llm.documents import DOCUMENT_KEY, select_keyed_texts, split_affected_rows
from quintal.llm.skew import join_totals
from quintal.llm.spans import merge_spans
from quintal.llm.suffix_array import SUFFIX_KEY, build_suffix_array
from quintal.operators.ranking import top_n_per_group
from quintal.scratch import materialize

MIN_LINES = 3
MIN_CHARS = 50
MIN_COPIES = 3
# An LCP interval can be arbitrarily large, so windows are partitioned into blocks of slots.
_BLOCK_SLOTS = 4096


def find_duplicate_runs(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Return the key and duplicate ``runs`` of each document that has lines to remove.

    Runs are disjoint, sorted ranges ``[start, end)`` of zero-based line numbers.
    """
    segments = materialize(
        _find_repeated_segments(documents, min_lines, min_chars, min_copies)
    )
    # Deduplicate segments first so that large groups of copies do not inflate the suffix array.
    distinct_segments = materialize(
        top_n_per_group(segments, 1, [*DOCUMENT_KEY, "first_line"], ["content"])
    )
    suffixes = build_suffix_array(
        distinct_segments.selectExpr("sequence_id", "lines.line_id AS symbols")
    )
    suffixes = materialize(
        suffixes.join(
            _get_suffix_starts(distinct_segments, min_lines, min_chars), SUFFIX_KEY
        )
    )
    line_ranges = transform(
        "spans", lambda span: _offsets_to_line_range(span.start, span.end)
    )
    suffix_match_runs = (
        merge_spans(
            _find_later_occurrences(_assign_lcp_intervals(suffixes, min_lines)),
            ["sequence_id"],
        )
        .groupBy("sequence_id")
        .agg(collect_list(struct("start", "end")).alias("spans"))
        .join(distinct_segments, "sequence_id")
        .select(*DOCUMENT_KEY, line_ranges.alias("runs"))
    )
    duplicate_segment_runs = segments.join(
        distinct_segments, "sequence_id", "left_anti"
    ).select(
        *DOCUMENT_KEY,
        array(_offsets_to_line_range(lit(0), size("lines"))).alias("runs"),
    )
    sorted_runs = sort_array(flatten(collect_list("runs"))).alias("runs")
    return materialize(
        suffix_match_runs.union(duplicate_segment_runs)
        .groupBy(*DOCUMENT_KEY)
        .agg(sorted_runs)
    )


def deduplicate_lines(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Return doc_id, deduplicated text, ``removed_runs`` and ``n_removed_lines`` for each row."""
    duplicate_runs = find_duplicate_runs(documents, min_lines, min_chars, min_copies)
    edited, unaffected = _remove_runs(
        documents.select("doc_id", "text"), duplicate_runs
    )
    combined = edited.select("row.*", "runs").unionByName(
        unaffected, allowMissingColumns=True
    )
    runs = coalesce("runs", array())
    removed_count = aggregate(
        runs, lit(0).cast("long"), lambda acc, run: acc + run.end - run.start
    )
    return combined.withColumns(
        {"removed_runs": runs, "n_removed_lines": removed_count}
    ).drop("runs")


def drop_repeated_lines(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Remove duplicate runs from each text and drop documents that become blank as a result."""
    edited, unaffected = _remove_runs(
        documents, find_duplicate_runs(documents, min_lines, min_chars, min_copies)
    )
    remaining = edited.filter(
        col("runs").isNull() | col("row.text").rlike(r"[^ \t\r\n]")
    )
    return unaffected.union(remaining.select("row.*"))


def _find_repeated_segments(
    documents: DataFrame, min_lines: int, min_chars: int, min_copies: int
) -> DataFrame:
    """Return the qualifying segments between unique lines, which no duplicate run can cross.

    A line's ``weight`` is its length, raised to ``min_chars`` if the line is frequent.
    """
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\r")))
    line_structs = transform(
        trimmed,
        lambda line, line_no: struct(
            line_no.alias("line"),
            unhex(md5(line)).alias("digest"),
            F.length(line).alias("chars"),
        ),
    )
    non_blank_lines = posexplode(
        F.filter(line_structs, lambda line: line.chars > 0)
    ).alias("position", "of")
    lines = select_keyed_texts(documents).select(*DOCUMENT_KEY, non_blank_lines)
    lines = materialize(lines.select(*DOCUMENT_KEY, "position", "of.*"))
    repeated_digests = (
        lines.groupBy("digest").count().filter(col("count") > 1).drop("count")
    )
    # Duplicate rows count as one document, so they must not inflate line frequencies.
    short_lines = (
        lines.filter(col("chars") < min_chars)
        .select("digest", *DOCUMENT_KEY, "position")
        .distinct()
    )
    frequent_digests = (
        short_lines.groupBy("digest").count().filter(col("count") >= min_copies)
    )
    weight_overrides = frequent_digests.select("digest", lit(min_chars).alias("weight"))
    repeated_digests = repeated_digests.join(weight_overrides, "digest", "left")
    line_ids = materialize(
        repeated_digests.withColumn("line_id", monotonically_increasing_id())
    )

    rank = dense_rank().over(Window.partitionBy(*DOCUMENT_KEY).orderBy("position"))
    return (
        lines.join(line_ids, "digest")
        .withColumn("weight", coalesce("weight", "chars"))
        .withColumn("unique_lines_before", col("position") - rank)
        .groupBy(*DOCUMENT_KEY, "unique_lines_before")
        .agg(
            sort_array(collect_set(struct("line", "line_id", "weight"))).alias("lines")
        )
        .filter((size("lines") >= min_lines) | (_weight(col("lines")) >= min_chars))
        .select(
            monotonically_increasing_id().alias("sequence_id"),
            *DOCUMENT_KEY,
            col("lines")[0].line.alias("first_line"),
            unhex(md5(to_json("lines.line_id"))).alias("content"),
            "lines",
        )
    )


def _get_suffix_starts(
    segments: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return each suffix's corpus position (``place``) and minimum qualifying run length."""

    def build_suffix_start(line: Column, offset: Column) -> Column:
        insufficient_lengths = F.filter(
            sequence(lit(1), lit(min_lines)),
            lambda length: _weight(F.slice("lines", offset + 1, length)) < min_chars,
        )
        return struct(
            offset.alias("offset"),
            struct(*DOCUMENT_KEY, line.line.alias("line")).alias("place"),
            least(size(insufficient_lengths) + 1, lit(min_lines)).alias("needed"),
        )

    return segments.select(
        "sequence_id", inline(transform("lines", build_suffix_start))
    )


def _assign_lcp_intervals(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Assign suffixes to longest common prefix (LCP) intervals, keyed by depth and first slot.

    An interval of depth d starts at a slot whose LCP is below d. Depth is capped at ``min_lines``,
    since enclosing and subsequent intervals already cover every line that a deeper one would.
    """
    suffix_depths = suffixes.select(
        "*",
        floor(col("slot") / _BLOCK_SLOTS).alias("block"),
        explode(sequence("needed", lit(min_lines))).alias("depth"),
    ).withColumn("opens", when(col("lcp") < col("depth"), col("slot")))
    block_window = Window.partitionBy("depth").orderBy("block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_starts = (
        suffix_depths.groupBy("depth", "block")
        .agg(F.max("opens").alias("opens"))
        .select(
            "depth", "block", F.max("opens").over(preceding_window).alias("carried")
        )
    )
    start_in_block = F.max("opens").over(
        Window.partitionBy("depth", "block").orderBy("slot")
    )
    return materialize(
        suffix_depths.join(preceding_starts, ["depth", "block"]).select(
            *SUFFIX_KEY,
            "place",
            "lcp",
            "depth",
            coalesce(start_in_block, "carried").alias("first_slot"),
        )
    )


def _find_later_occurrences(suffixes: DataFrame) -> DataFrame:
    """Return the span of each interval's longest common prefix in all but its earliest suffix."""
    interval_key = ["depth", "first_slot"]
    runs = suffixes.groupBy(*interval_key).agg(
        F.min(when(col("lcp") >= col("depth"), col("lcp"))).alias("length"),
        F.min("place").alias("earliest"),
    )
    end = (col("offset") + col("length")).alias("end")
    return (
        join_totals(suffixes, runs.filter(col("length").isNotNull()), interval_key)
        .filter(col("place") != col("earliest"))
        .select("sequence_id", col("offset").alias("start"), end)
    )


def _remove_runs(
    documents: DataFrame, duplicate_runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove the given runs from the texts, shuffling only the rows that may be affected."""
    candidates, unaffected = split_affected_rows(documents, duplicate_runs)
    retained_slices = zip_with(
        array_prepend("runs.end", 0),
        array_append("runs.start", size("lines")),
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    text = coalesce(array_join(flatten(retained_slices), "\n"), col("row.text"))
    edited = candidates.drop("text").join(duplicate_runs, DOCUMENT_KEY, "left")
    edited = edited.withColumn("lines", split("row.text", "\n"))
    return (
        edited.select(col("row").withField("text", text).alias("row"), "runs"),
        unaffected,
    )


def _offsets_to_line_range(start: Column, end: Column) -> Column:
    """Convert a range of offsets within a segment to a range of document line numbers."""
    lines = col("lines")
    return struct(
        lines[start].line.alias("start"), (lines[end - 1].line + 1).alias("end")
    )


def _weight(lines: Column) -> Column:
    return aggregate(lines, lit(0).cast("long"), lambda acc, line: acc + line.weight)
