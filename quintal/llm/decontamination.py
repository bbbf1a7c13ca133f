"""Find benchmark text in training documents using a positional inverted index.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. Each
benchmark item is split into sliding windows of consecutive words. The postings of a window's rarest
word, minus that word's offset, give the candidate start positions. The postings of its second
rarest word prune nearly all of those candidates, and the other words' postings verify the rest.
Only DataFrame functions are used.

Edge cases: documents are read as described in ``quintal.llm.documents``. A null or empty document
or item text has no words and matches nothing. An item shorter than a window forms a single window.
Items that share an id count as one; an item with a null id flags matching words but is not listed.
Texts are never truncated, and an empty benchmark leaves every document uncontaminated.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from quintal.llm.documents import DOCUMENT_KEY, select_keyed_texts, exclude_documents
from quintal.llm.skew import join_totals
from quintal.llm.spans import merge_spans
from quintal.operators.sieve import filter_possible_matches
from quintal.scratch import broadcast_if_small, materialize, create_scratch_dir

WINDOW_WORDS = 10
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel term indexed after a document's last word; its position is the word count.
END_TOKEN = ""
# Postings are joined to candidates in bins of this many positions, so that a word repeated
# throughout a long document is not paired with all its other occurrences.
_STRETCH = 16
_CANDIDATE_KEY = [*DOCUMENT_KEY, "window_id", "start", "length"]


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted postings of ``term``, the document key and the word's zero-based ``position``."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        only_for: DataFrame | None = None,
    ) -> "PositionalIndex":
        """Index documents into a new directory, by default in scratch storage.

        A full index can be reused for any benchmark. Passing a benchmark as ``only_for`` omits the
        terms that do not occur in it.
        """
        spark = documents.sparkSession
        path = path or f"{create_scratch_dir(spark, 'index')}/postings"
        exploded_words = posexplode(array_append(_words("text"), END_TOKEN)).alias(
            "position", "word"
        )
        postings = (
            select_keyed_texts(documents)
            .select(*DOCUMENT_KEY, exploded_words)
            .select(_fold_case(col("word")).alias("term"), *DOCUMENT_KEY, "position")
        )
        if only_for is not None:
            terms = only_for.select(explode(_extract_terms("text")).alias("term"))
            postings = _filter_postings_by_terms(
                postings, terms.union(spark.range(1).select(lit(END_TOKEN)))
            )
        postings.write.parquet(path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load a previously built index."""
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return the word count, ``n_words``, of each indexed document."""
        end_postings = self.postings.filter(col("term") == END_TOKEN)
        return end_postings.groupBy(*DOCUMENT_KEY).agg(
            F.max("position").cast("long").alias("n_words")
        )

    def search(self, windows: DataFrame, slop: int = 0) -> DataFrame:
        """Find occurrences of the windows produced by ``build_benchmark_windows``.

        Returns the document key, window_id, start, end and shift. Matches are anchored on the
        rarest word, and each other word may be up to ``slop`` positions from its expected position.
        ``shift`` is the largest such distance: 0 for an exact phrase match, and positive for a
        proximity match.
        """
        ranked_terms = materialize(self._by_rarity(windows))
        rarity = col("rarity")
        candidates = self.postings.join(
            broadcast_if_small(ranked_terms.filter(rarity == 1)), "term"
        ).select(
            *DOCUMENT_KEY,
            "window_id",
            (col("position") - col("offset")).alias("start"),
            "length",
        )
        second_rarest = ranked_terms.filter(rarity == least(lit(2), "length"))
        pruned = _intersect_postings(
            candidates,
            second_rarest,
            _filter_postings_by_terms(self.postings, second_rarest),
            slop,
        )
        pruned = materialize(pruned.select(*_CANDIDATE_KEY).distinct())
        matches = (
            _intersect_postings(
                pruned,
                ranked_terms,
                filter_possible_matches(self.postings, pruned, "doc_id"),
                slop,
            )
            .groupBy(*_CANDIDATE_KEY, "offset")
            .agg(F.min("shift").alias("shift"))
            .groupBy(*_CANDIDATE_KEY)
            .agg(count("*").alias("found"), F.max("shift").alias("shift"))
            .filter(col("found") == col("length"))
        )
        end = (col("start") + col("length")).alias("end")
        return materialize(
            matches.select(*DOCUMENT_KEY, "window_id", "start", end, "shift")
        )

    def _by_rarity(self, windows: DataFrame) -> DataFrame:
        """Rank the terms of each distinct window by corpus frequency, rarest first."""
        frequencies = self.postings.groupBy("term").agg(count("*").alias("frequency"))
        rarest_first = Window.partitionBy("window_id").orderBy(
            asc_nulls_first("frequency"), "offset"
        )
        exploded_terms = posexplode("terms").alias("offset", "term")
        distinct_windows = windows.select("window_id", "terms").distinct()
        window_terms = distinct_windows.select(
            "window_id", size("terms").alias("length"), exploded_terms
        )
        return (
            join_totals(window_terms, frequencies, ["term"], "left")
            .withColumn("rarity", row_number().over(rarest_first))
            .drop("frequency")
        )


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's windows as item_id, terms and a window_id shared by identical windows."""
    last_start = greatest(size("terms") - window_words + 1, lit(1))
    starts = sequence(lit(1), last_start)
    windows = transform(starts, lambda start: F.slice("terms", start, window_words))
    return (
        benchmark.select("item_id", _extract_terms("text").alias("terms"))
        .filter(size("terms") > 0)
        .select("item_id", explode(windows).alias("terms"))
        .withColumn("window_id", unhex(md5(array_join("terms", " "))))
    )


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 2,
) -> DataFrame:
    """Return one row per indexed document describing its overlap with the benchmark.

    ``spans`` are the word ranges covered by exact window matches and ``n_hit`` is their total
    length. ``item_ids`` lists the items those windows came from; ``near_item_ids`` lists additional
    items that have only proximity matches.
    """
    windows = build_benchmark_windows(benchmark, window_words)
    matches = index.search(windows, slop)
    is_exact = col("shift") == 0
    spans = (
        merge_spans(matches.filter(is_exact), DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
    matched_items = (
        matches.join(
            broadcast_if_small(windows.select("window_id", "item_id")), "window_id"
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_set(when(is_exact, col("item_id")))).alias("item_ids"),
            sort_array(collect_set("item_id")).alias("all_item_ids"),
        )
    )
    return (
        index.lengths()
        .join(spans, DOCUMENT_KEY, "left")
        .join(matched_items, DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce(array_except("all_item_ids", "item_ids"), array()).alias(
                "near_item_ids"
            ),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows whose text contains a benchmark window, preserving all columns."""
    index = PositionalIndex.build(documents, only_for=benchmark)
    return exclude_documents(
        documents,
        index.search(build_benchmark_windows(benchmark, window_words)).select(
            *DOCUMENT_KEY
        ),
    )


def _intersect_postings(
    candidates: DataFrame, window_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Join candidates to the given terms' postings within ``slop`` of their expected positions."""
    expected_position = col("start") + col("offset")
    position_bins = sequence(
        *(floor((expected_position + delta) / _STRETCH) for delta in (-slop, slop))
    )
    return (
        candidates.join(
            broadcast_if_small(window_terms.select("window_id", "offset", "term")),
            "window_id",
        )
        .withColumn("stretch", explode(position_bins))
        .join(
            postings.withColumn("stretch", floor(col("position") / _STRETCH)),
            [*DOCUMENT_KEY, "stretch", "term"],
        )
        .withColumn("shift", F.abs(col("position") - expected_position))
        .filter(col("shift") <= slop)
    )


def _filter_postings_by_terms(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return postings.join(broadcast_if_small(terms.select("term").distinct()), "term")


def _words(text_col: str) -> Column:
    return regexp_extract_all(text_col, lit(WORD_PATTERN), 0)


def _extract_terms(text_col: str) -> Column:
    return transform(_words(text_col), _fold_case)


def _fold_case(word: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster than ``translate``, but only safe for ASCII."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == length(word), lower(word)).otherwise(translated)
