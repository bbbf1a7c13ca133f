"""Exact top-k inner-product search with vector-approximation files (Weber, Schek and Blott, 1998).

Every vector is stored twice: exactly, and quantized to a one-byte grid cell index per dimension.
A search scans only the quantized vectors, pairing query blocks with row blocks, to get lower and
upper bounds on each score. It then rescores candidates exactly, by descending upper bound, until no
remaining candidate could displace a query's kth result. Scores are integers, so ties are exact too;
they are broken by the smaller vec_id.

Edge cases: a row is dropped if its id or vector is null, if a component is null or not finite, or
if its squared fixed-point norm is at least 2**62, since its scores could overflow a long. Duplicate
ids keep the vector that sorts first. Shorter vectors are zero-padded, so an empty vector scores 0.
Other columns are ignored, and an empty table or query set produces an empty result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from quintal.llm.arrays import to_binary_array, unpack_bytes, unpack_lists
from quintal.llm.workers import prepare_session
from quintal.operators.ranking import top_n_per_group
from quintal.operators.sieve import filter_possible_matches
from quintal.scratch import materialize

SCALE = 1024
ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 16_384
_QUERIES_PER_PRODUCT = 64


def to_fixed_point(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Convert each valid embedding to a ``vector`` of floor(scale * x), deduplicated by vec_id."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = (
        embeddings.select(col("vec_id").cast("long"), scaled.alias("vector"))
        .filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
        .withColumn("vector", transform("vector", lambda x: floor(x)))
    )
    return top_n_per_group(valid_vectors, 1, ["vector"], ["vec_id"]).drop(
        "list_position"
    )


@dataclass(frozen=True)
class QuantizationGrid:
    """Uniform scalar quantization grid.

    Cell c of dimension d covers ``width[d]`` integers starting at ``low[d] + c * width[d]``.
    """

    low: np.ndarray
    width: np.ndarray

    def cells(self, vectors: pa.ListArray) -> pa.Array:
        """Quantize each vector to a one-byte cell index per dimension."""
        cells = ((self.matrix(vectors) - self.low) // self.width).astype(np.uint8)
        return to_binary_array(
            cells.ravel(), np.arange(len(cells) + 1) * len(self.low)
        ).cast(pa.binary())

    def centres(self, cells: pa.Array) -> np.ndarray:
        """Dequantize vectors to their cell centres, with an error of at most half a cell width."""
        cell_indices = unpack_bytes(cells)[0].reshape(len(cells), len(self.low))
        return self.low + cell_indices * self.width + (self.width - 1) / 2

    def bounds(
        self, queries: np.ndarray, centres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each query's score against any vector in each cell."""
        queries = queries.astype(np.float64)
        rounding_error = (
            (np.abs(self.low) + 256 * self.width) * len(self.low) * 2.0**-50
        )
        max_error = (np.abs(queries) @ ((self.width - 1) / 2 + rounding_error))[:, None]
        approx_scores = queries @ centres.T
        limit = 1.5 * 2**62
        return np.ceil(approx_scores - max_error).clip(-limit), np.floor(
            approx_scores + max_error
        ).clip(None, limit)

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Stack vectors as matrix rows, zero-padded or truncated to the grid's dimensions."""
        values, offsets = unpack_lists(vectors)
        lengths = np.diff(offsets)
        padded = np.zeros((len(lengths), lengths.max(initial=len(self.low))), np.int64)
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
        return padded[:, : len(self.low)]


@dataclass(frozen=True)
class ApproximationFile:
    """VA-file index holding the exact vectors, their approximations and the quantization grid."""

    vectors: DataFrame
    approximations: DataFrame
    grid: QuantizationGrid

    @classmethod
    def build(cls, vectors: DataFrame, bits: int = 8) -> "ApproximationFile":
        """Index the output of ``to_fixed_point``, using 2**bits equal-width cells per dimension."""
        if not 1 <= bits <= 8:
            raise ValueError("A cell number takes from 1 to 8 bits.")
        prepare_session(vectors.sparkSession)
        vectors = materialize(vectors)
        ranges = (
            vectors.select(posexplode("vector").alias("dimension", "x"))
            .groupBy("dimension")
            .agg(least(F.min("x"), lit(0)), greatest(F.max("x"), lit(0)))
        )
        _, low, high = np.array(sorted(ranges.collect()), np.int64).reshape(-1, 3).T
        grid = QuantizationGrid(low, (high - low) // 2**bits + 1)

        @arrow_udf("binary")
        def quantize(column: pa.Array) -> pa.Array:
            return grid.cells(column)

        content_hash = unhex(md5(to_json("vector"))).alias("content")
        approximations = vectors.select(
            "vec_id", content_hash, quantize("vector").alias("cells")
        )
        return cls(vectors, materialize(approximations), grid)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        rows_per_block: int = ROWS_PER_BLOCK,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return query_id, rank (1-based), vec_id and score for each fixed-point query's top k.

        The row with the same id as the query is excluded.
        """
        queries = queries.select(
            col("vec_id").alias("query_id"), col("vector").alias("query")
        )
        candidates = materialize(
            self._scan(queries, k, rows_per_block, queries_per_block)
        )
        top_k, page_size = None, 2 * k
        while top_k is None or not candidates.isEmpty():
            page = materialize(
                _top_k_per_query(candidates, "upper", page_size).select(
                    "query_id", "vec_id"
                )
            )
            scores = self._exact_scores(page, queries)
            merged_scores = (
                scores if top_k is None else scores.union(top_k.select(*scores.columns))
            )
            top_k = materialize(_top_k_per_query(merged_scores, "score", k))
            candidates = candidates.join(page, ["query_id", "vec_id"], "left_anti")
            candidates = materialize(_prune_candidates(candidates, top_k, k))
            page_size = page_size * 4
        return top_k.select(
            "query_id", col("list_position").alias("rank"), "vec_id", "score"
        )

    def _scan(
        self, queries: DataFrame, k: int, rows_per_block: int, queries_per_block: int
    ) -> DataFrame:
        """Return score upper bounds for rows that could be in a query's top k in their block."""
        grid = self.grid
        n_row_blocks = self.approximations.count() // rows_per_block + 1
        n_query_blocks = queries.count() // queries_per_block + 1
        # Duplicate vectors tie, so keep only the first k, plus one in case the query is among them.
        rows = top_n_per_group(
            self.approximations, k + 1, ["vec_id"], ["content"]
        ).select(
            "vec_id",
            "cells",
            _hash_to_block("vec_id", n_row_blocks).alias("row_block"),
            _explode_block_ids(n_query_blocks).alias("query_block"),
        )
        queries = queries.select(
            "*",
            _explode_block_ids(n_row_blocks).alias("row_block"),
            _hash_to_block("query_id", n_query_blocks).alias("query_block"),
        )

        def scan(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
            return _scan_block(grid, query_block, row_block.sort_by("vec_id"), k)

        block_cols = ["row_block", "query_block"]
        cogrouped = queries.groupBy(*block_cols).cogroup(rows.groupBy(*block_cols))
        return cogrouped.applyInArrow(scan, "query_id long, vec_id long, upper long")

    def _exact_scores(self, page: DataFrame, queries: DataFrame) -> DataFrame:
        products = zip_with("query", "vector", lambda x, y: coalesce(x * y, lit(0)))
        score = aggregate(products, lit(0).cast("long"), lambda acc, x: acc + x)
        return (
            page.join(filter_possible_matches(self.vectors, page, "vec_id"), "vec_id")
            .join(queries, "query_id")
            .select("query_id", "vec_id", score.alias("score"))
        )


def _scan_block(
    grid: QuantizationGrid, query_block: pa.Table, row_block: pa.Table, k: int
) -> pa.Table:
    candidates = [np.empty((3, 0), np.int64)]
    if len(query_block) and len(row_block):
        query_ids = query_block["query_id"].to_numpy()
        vec_ids = row_block["vec_id"].to_numpy()
        queries = grid.matrix(query_block["query"].combine_chunks())
        centres = grid.centres(row_block["cells"].combine_chunks())
        for start in range(0, len(queries), _QUERIES_PER_PRODUCT):
            batch = slice(start, start + _QUERIES_PER_PRODUCT)
            lower, upper = grid.bounds(queries[batch], centres)
            eligible = query_ids[batch, None] != vec_ids
            query_idx, row_idx = np.nonzero(
                eligible & _top_k_candidate_mask(lower, upper, eligible, k)
            )
            upper_bounds = upper[query_idx, row_idx].astype(np.int64)
            candidates.append(
                np.stack([query_ids[batch][query_idx], vec_ids[row_idx], upper_bounds])
            )
    return pa.table(list(np.hstack(candidates)), ["query_id", "vec_id", "upper"])


def _top_k_candidate_mask(
    lower: np.ndarray, upper: np.ndarray, eligible: np.ndarray, k: int
) -> np.ndarray:
    """Flag entries that could rank in each row's eligible top k; ties go to the lower index."""
    if lower.shape[1] <= k:
        return eligible
    lower = np.where(eligible, lower, -np.inf)
    threshold = np.partition(lower, -k, axis=1)[:, -k, None]
    meets_threshold = lower >= threshold
    n_preceding = meets_threshold.cumsum(axis=1, dtype=np.int32) - meets_threshold
    return (upper > threshold) | ((upper == threshold) & (n_preceding < k))


def _top_k_per_query(df: DataFrame, score_col: str, k: int) -> DataFrame:
    return top_n_per_group(df, k, [desc(score_col), "vec_id"], ["query_id"])


def _prune_candidates(candidates: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Keep candidates whose upper bound outranks the kth result, or whose query has under k."""
    thresholds = top_k.filter(col("list_position") == k).select(
        "query_id", _ranking_key("score").alias("kth")
    )
    return (
        candidates.join(thresholds, "query_id", "left")
        .filter(col("kth").isNull() | (_ranking_key("upper") > col("kth")))
        .drop("kth")
    )


def _ranking_key(score_col: str) -> Column:
    return struct(
        col(score_col).alias("value"), bitwise_not("vec_id").alias("earliness")
    )


def _hash_to_block(id_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(id_col), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))
