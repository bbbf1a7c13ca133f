"""Find documents whose word n-gram sets have high Jaccard similarity, using a Chosen Path join.

1. Deduplicate identical shingle sets, so that only one representative of each is processed.
2. Hash similar sets into shared buckets with ``chosen_path``.
3. Compare the sets in oversized buckets with a centre set. Those close to it form a *core*, whose
   members are pairwise similar because Jaccard distance satisfies the triangle inequality. A large
   cluster of near-duplicates therefore costs one comparison per member.
4. Compare the remaining pairs in each bucket by brute force, in tiles of bounded size. Each pair is
   assigned to its first shared bucket and is pruned if its sizes or sketches rule out a match.
5. Fetch the texts of the remaining candidates and compute their exact similarity.

Pairs are never materialized as rows: each tile aggregates its matches per set. There are no false
positives. The false negative rate is about 1 - recall at the threshold, and far lower above it.
Words are lowercased and split on ASCII whitespace.

Edge cases: documents are read as described in ``quintal.llm.documents``, and repeated rows count as
duplicates. Null, empty and blank texts have no shingles and no matches. A text shorter than the
shingle size yields one shingle, and long texts are not truncated. The threshold is inclusive. Empty
input produces an empty result.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quintal.llm import chosen_path, shingles
from quintal.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    unpack_bytes,
    unpack_lists,
)
from quintal.llm.components import find_component_roots
from quintal.llm.documents import DOCUMENT_KEY, select_keyed_texts, split_affected_rows
from quintal.llm.skew import join_totals
from quintal.llm.workers import map_groups, map_texts, slice_text_batches
from quintal.operators.ranking import top_n_per_group
from quintal.operators.sieve import filter_possible_matches
from quintal.scratch import broadcast_if_small, materialize

_TileReducer = Callable[["_Tile", np.ndarray], pa.Table]


@dataclass(frozen=True)
class JaccardJoinSettings:
    """Shingle size, similarity threshold, target recall, and bucket and block size limits."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 256
    block_sets: int = 1024
    block_shingles: int = 750_000


@dataclass(frozen=True)
class SimilarityJoin:
    """The materialized state of a similarity self-join.

    ``members`` maps each document key to the ``digest`` of its shingle set. ``sets`` has one row
    per distinct set, with its set_id, its representative's key and its row count (``copies``).
    ``buckets`` is the output of ``chosen_path.build_leaf_buckets``.
    """

    documents: DataFrame
    members: DataFrame
    sets: DataFrame
    buckets: DataFrame
    settings: JaccardJoinSettings

    @classmethod
    def of(
        cls, documents: DataFrame, settings: JaccardJoinSettings = JaccardJoinSettings()
    ) -> "SimilarityJoin":
        """Build a similarity self-join over ``documents``."""
        members = materialize(_compute_set_summaries(documents, settings.shingle_words))
        non_empty = members.filter(col("size") > 0)
        copy_counts = non_empty.groupBy("digest").agg(count("*").alias("copies"))
        sets = materialize(
            top_n_per_group(non_empty, 1, DOCUMENT_KEY, ["digest"])
            .join(copy_counts, "digest")
            .withColumn("set_id", monotonically_increasing_id())
        )
        buckets = chosen_path.build_leaf_buckets(
            sets, settings.threshold, settings.recall, settings.small_bucket
        )
        return cls(
            documents, members.select(*DOCUMENT_KEY, "digest"), sets, buckets, settings
        )

    def classes(self) -> DataFrame:
        """Return each row's document key, class_id, class_size, n_links, copy_of and is_first.

        A class is a connected component, identified by its minimum doc_id; ``is_first`` flags its
        minimum key. ``n_links`` counts the other rows that are similar to this one, and ``copy_of``
        is the minimum doc_id with an identical shingle set.
        """
        return self._classes(self._cores((1 + self.settings.threshold) / 2))

    def components(self) -> DataFrame:
        """Return the result of ``classes`` without ``n_links``.

        This is cheaper for loosely connected clusters, because a core can include every set that
        matches its centre, even if the members do not match each other.
        """
        return self._classes(self._cores(self.settings.threshold)).drop("n_links")

    def links(self) -> DataFrame:
        """Return each match between representatives once: doc_id, ``partners``, ``similarities``.

        A document's matches may span several rows.
        """
        empty_cores = self.sets.withColumn("core", col("set_id")).limit(0)
        schema = "doc_id long, partners array<long>, similarities array<double>"
        return self._link(empty_cores, _build_adjacency_lists, schema)

    def _classes(self, cores: DataFrame) -> DataFrame:
        core_sizes = cores.groupBy("core").agg(F.sum("copies").alias("rows"))
        core_matches = join_totals(cores, core_sizes, ["core"]).select(
            "set_id", col("rows") - col("copies"), "core"
        )
        tile_matches = self._link(
            cores, _summarize_tile_matches, "set_id long, links long, hub long"
        )
        matches = materialize(tile_matches.union(core_matches))
        roots = find_component_roots(matches.select("set_id", "hub")).withColumnRenamed(
            "node", "set_id"
        )
        match_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
        matched_sets = materialize(
            self.sets.join(roots, "set_id", "left")
            .join(match_counts, "set_id", "left")
            .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
            .filter(col("n_links") > 0)
            .select(
                "digest",
                *DOCUMENT_KEY,
                "copies",
                "n_links",
                coalesce("root", "set_id").alias("root"),
            )
        )
        component_stats = matched_sets.groupBy("root").agg(
            F.min(struct(*DOCUMENT_KEY)).alias("first"),
            F.sum("copies").alias("class_size"),
        )
        set_components = join_totals(matched_sets, component_stats, ["root"]).select(
            "digest", "first", "class_size", "n_links", col("doc_id").alias("copy_of")
        )
        return self.members.join(set_components, "digest", "left").select(
            *DOCUMENT_KEY,
            coalesce("first.doc_id", "doc_id").alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("copy_of", "doc_id").alias("copy_of"),
            coalesce(col("first") == struct(*DOCUMENT_KEY), lit(True)).alias(
                "is_first"
            ),
        )

    def _cores(self, core_threshold: float) -> DataFrame:
        """Return the sets whose similarity to their centre (``core``) exceeds ``core_threshold``."""

        def filter_core_members(tile: _Tile, similarity: np.ndarray) -> pa.Table:
            candidates = tile.right.select(["set_id", "core", "size", "copies"])
            return candidates.filter(similarity[0] > core_threshold)

        tiles = materialize(_build_centre_tiles(self.buckets, self.sets, self.settings))
        schema = "set_id long, core long, size long, copies long"
        return materialize(self._compare(tiles, filter_core_members, schema))

    def _link(self, cores: DataFrame, reducer: _TileReducer, schema: str) -> DataFrame:
        """Apply ``reducer`` to each tile's similarities, zeroing non-matches and same-core pairs."""
        threshold = self.settings.threshold

        def reduce_matches(tile: _Tile, similarity: np.ndarray) -> pa.Table:
            is_match = tile.candidates(threshold) & (similarity >= threshold)
            return reducer(tile, similarity * is_match)

        tiles = _build_tiles(self.buckets, self.sets, cores, self.settings)
        return self._compare(
            materialize(_plausible(tiles, threshold)), reduce_matches, schema
        )

    def _compare(
        self, tiles: DataFrame, reducer: _TileReducer, schema: str
    ) -> DataFrame:
        """Join materialized tiles to their texts and pass exact similarities to ``reducer``."""
        shingle_words = self.settings.shingle_words

        def build_shingle_sets(rows: pa.Table) -> list[np.ndarray]:
            batches = slice_text_batches(rows.to_batches())
            return [
                s
                for batch in batches
                for s in shingles.compute_shingle_sets(batch["text"], shingle_words)
            ]

        def compare_tile(rows: pa.Table) -> pa.Table:
            tile = _Tile(rows)
            intersections = shingles.compute_intersection_sizes(
                *tile.both(build_shingle_sets)
            )
            return reducer(
                tile,
                intersections / (np.add.outer(*tile.numbers("size")) - intersections),
            )

        texts = filter_possible_matches(
            select_keyed_texts(self.documents), tiles, "doc_id"
        )
        texts = top_n_per_group(texts, 1, DOCUMENT_KEY, DOCUMENT_KEY).drop(
            "list_position"
        )
        return map_groups(tiles.join(texts, DOCUMENT_KEY), "tile", compare_tile, schema)


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Keep one row per connected component, the one with the minimum doc_id, with all columns."""
    components = SimilarityJoin.of(documents, settings).components()
    duplicate_keys = materialize(
        components.filter("class_size > 1").select(*DOCUMENT_KEY, "is_first").distinct()
    )
    affected, unaffected = split_affected_rows(documents, duplicate_keys)
    flagged = affected.drop("text").join(duplicate_keys, DOCUMENT_KEY, "left")
    is_repeat = (
        row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy(*DOCUMENT_KEY)) > 1
    )
    should_keep = col("is_first").isNull() | (col("is_first") & ~col("repeat"))
    return unaffected.union(
        flagged.withColumn("repeat", is_repeat).filter(should_keep).select("row.*")
    )


class _Tile:
    """A unit of pairwise comparison: two blocks of a bucket, or one block paired with itself."""

    def __init__(self, rows: pa.Table):
        self.within = rows["within"][0].as_py()
        self.left = rows if self.within else rows.filter(rows["is_left"])
        self.right = rows if self.within else rows.filter(pc.invert(rows["is_left"]))

    def both(self, func: Callable) -> tuple:
        """Apply ``func`` to the left and right blocks, calling it once if they are the same."""
        left = func(self.left)
        return left, left if self.within else func(self.right)

    def numbers(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        return self.both(lambda rows: rows[column].to_numpy())

    def candidates(self, threshold: float) -> np.ndarray:
        """Return a mask of distinct candidate pairs that share no core or earlier bucket."""
        # Allow five standard deviations above the expected Hamming distance at the threshold.
        expected_distance = shingles.SIGNATURE_LENGTH * (1 - threshold) / 2
        max_distance = expected_distance + 5 * math.sqrt(
            expected_distance * (1 + threshold) / 2
        )
        sizes = self.numbers("size")
        mask = (
            shingles.compute_hamming_distances(*self.both(_unpack_sketches))
            <= max_distance
        )
        mask &= np.minimum.outer(*sizes) / np.maximum.outer(*sizes) >= threshold
        mask &= np.not_equal.outer(*self.numbers("core"))
        if self.within:
            mask = np.triu(mask, 1)
        if mask.any():
            mask &= (
                shingles.compute_intersection_sizes(*self.both(_unpack_earlier_paths))
                == 0
            )
        return mask


def _unpack_sketches(rows: pa.Table) -> np.ndarray:
    packed, _ = unpack_bytes(rows["sketch"].combine_chunks())
    return packed.reshape(len(rows), shingles.SIGNATURE_LENGTH // 8)


def _unpack_earlier_paths(rows: pa.Table) -> list[np.ndarray]:
    paths, offsets = unpack_lists(rows["earlier"].combine_chunks())
    return np.split(paths, offsets[1:-1])


def _compute_set_summaries(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's key with its shingle set's size, digest, MinHash signature and sketch."""

    def summarize_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingles.compute_shingle_sets(rows["text"], shingle_words)
        sizes = np.array(list(map(len, sets)))
        signatures = np.zeros((len(sets), shingles.SIGNATURE_LENGTH), np.uint32)
        signatures[sizes > 0] = shingles.compute_minhash_signatures(
            [s for s in sets if len(s)]
        )
        offsets = np.arange(len(sets) + 1) * shingles.SIGNATURE_LENGTH
        return pa.record_batch(
            {
                **{name: rows[name] for name in DOCUMENT_KEY},
                "size": sizes,
                "digest": list(map(xxhash.xxh3_128_digest, sets)),
                "signature": to_list_array(signatures.view(np.int32).ravel(), offsets),
                "sketch": list(map(bytes, shingles.compute_bit_sketches(signatures))),
            }
        )

    schema = "size long, digest binary, signature array<int>, sketch binary"
    return map_texts(
        select_keyed_texts(documents),
        summarize_batch,
        f"doc_id long, text_hash long, {schema}",
    )


def _block_count(
    num_sets: Column, num_shingles: Column, settings: JaccardJoinSettings
) -> Column:
    """Return the number of blocks needed under the per-block set and shingle limits."""
    num_blocks = ceil(
        greatest(num_sets / settings.block_sets, num_shingles / settings.block_shingles)
    )
    return least(num_blocks, num_sets)


def _filter_oversized_buckets(
    buckets: DataFrame, settings: JaccardJoinSettings
) -> DataFrame:
    return buckets.filter(_block_count(col("members"), col("weight"), settings) > 1)


def _build_centre_tiles(
    buckets: DataFrame, sets: DataFrame, settings: JaccardJoinSettings
) -> DataFrame:
    """Build tiles that pair each member of an oversized bucket with one centre set.

    The centre is the set in the member's buckets with the largest total bucket size. A cluster's
    most representative set appears in all of its large buckets, so every member selects it.
    """
    oversized = _filter_oversized_buckets(buckets, settings)
    sets = sets.select("set_id", *DOCUMENT_KEY, "size", "copies")
    total_bucket_size = F.sum("members").over(Window.partitionBy("set_id"))
    centres = (
        oversized.withColumn("company", total_bucket_size)
        .groupBy("path")
        .agg(F.max(struct("company", "set_id")).alias("centre"))
    )
    assignments = materialize(
        join_totals(oversized, centres, ["path"])
        .groupBy("set_id")
        .agg(F.max("centre").set_id.alias("core"))
        .join(sets, "set_id")
    )
    num_blocks = _block_count(count("*"), F.sum("size"), settings).alias("blocks")
    cores = assignments.groupBy("core").agg(num_blocks)
    left = cores.join(sets, col("core") == col("set_id")).withColumns(
        {"block": explode(sequence(lit(0), col("blocks") - 1)), "is_left": lit(True)}
    )
    right = join_totals(assignments, cores, ["core"]).withColumns(
        {"block": pmod(xxhash64("set_id"), "blocks"), "is_left": lit(False)}
    )
    return left.unionByName(right).withColumns(
        {"tile": concat_ws("/", "core", "block"), "within": lit(False)}
    )


def _build_tiles(
    buckets: DataFrame, sets: DataFrame, cores: DataFrame, settings: JaccardJoinSettings
) -> DataFrame:
    """Hash-partition buckets into bounded blocks and replicate each set to its block's tiles.

    A bucket's largest core occupies the last (inner) blocks, which are compared only with the
    remaining (outer) blocks.
    """
    largest_cores = (
        _filter_oversized_buckets(buckets, settings)
        .join(cores, "set_id")
        .groupBy("path", "core")
        .agg(count("*").alias("members"), F.sum("size").alias("weight"))
        .groupBy("path")
        .agg(F.max(struct("members", "weight", "core")).alias("largest"))
    )
    core_size = zeroifnull("largest.members")
    core_shingles = zeroifnull("largest.weight")
    bucket_layout = struct(
        "path",
        col("largest.core").alias("inner_core"),
        _block_count(core_size, core_shingles, settings).alias("inner"),
        _block_count(
            col("members") - core_size, col("weight") - core_shingles, settings
        ).alias("outer"),
    )
    num_inner = col("inner")
    num_outer = col("outer")
    block_hash = xxhash64("set_id", "path")
    is_inner = col("core") == col("inner_core")
    own_block = col("own_block")
    other_block = col("other_block")
    return (
        buckets.join(broadcast_if_small(largest_cores), "path", "left")
        .groupBy("set_id")
        .agg(collect_list(bucket_layout).alias("buckets"))
        .join(
            sets.select("set_id", *DOCUMENT_KEY, "size", "copies", "sketch"), "set_id"
        )
        .join(cores.select("set_id", "core"), "set_id", "left")
        .select("*", inline("buckets"))
        .withColumns(
            {
                "earlier": F.filter("buckets.path", lambda path: path < col("path")),
                "own_block": when(
                    is_inner, num_outer + pmod(block_hash, num_inner)
                ).otherwise(pmod(block_hash, num_outer)),
                "blocks_met": when(is_inner, num_outer).otherwise(
                    num_outer + num_inner
                ),
            }
        )
        .filter(col("blocks_met") > 0)
        .withColumn("other_block", explode(sequence(lit(0), col("blocks_met") - 1)))
        .select(
            concat_ws(
                "/",
                "path",
                least(own_block, other_block),
                greatest(own_block, other_block),
            ).alias("tile"),
            (own_block == other_block).alias("within"),
            (own_block < other_block).alias("is_left"),
            # Give each set without a core a unique negative core ID.
            coalesce("core", bitwise_not("set_id")).alias("core"),
            "set_id",
            *DOCUMENT_KEY,
            "size",
            "copies",
            "sketch",
            "earlier",
        )
    )


def _plausible(tiles: DataFrame, threshold: float) -> DataFrame:
    """Keep the rows that belong to at least one candidate pair in their tile."""

    def filter_candidates(rows: pa.Table) -> pa.Table:
        tile = _Tile(rows)
        mask = tile.candidates(threshold)
        if tile.within:
            return rows.filter(mask.any(axis=1) | mask.any(axis=0))
        sides = [
            tile.left.filter(mask.any(axis=1)),
            tile.right.filter(mask.any(axis=0)),
        ]
        return pa.concat_tables(sides)

    return map_groups(tiles, "tile", filter_candidates, tiles.schema)


def _summarize_tile_matches(tile: _Tile, similarity: np.ndarray) -> pa.Table:
    """Return each matched set's matching row count and minimum connected set_id in this tile."""
    is_match = similarity > 0
    adjacency = is_match
    if tile.within:
        is_match |= is_match.T
        adjacency = is_match | np.eye(len(is_match), dtype=bool)
    set_ids = tile.numbers("set_id")
    copies = tile.numbers("copies")
    match_counts = (is_match @ copies[1], copies[0] @ is_match)
    labels = _propagate_min_labels(adjacency, *set_ids)
    sides = slice(1 if tile.within else 2)
    columns = [
        np.concatenate(column[sides]) for column in (set_ids, match_counts, labels)
    ]
    return pa.table(columns, ["set_id", "links", "hub"]).filter(columns[1] > 0)


def _propagate_min_labels(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each node of a bipartite graph with the minimum ID in its connected component."""
    sentinel = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        new_right = np.minimum(
            right, np.where(adjacency, new_left[:, None], sentinel).min(axis=0)
        )
        if np.array_equal(new_right, right):
            return new_left, new_right
        left, right = new_left, new_right


def _build_adjacency_lists(tile: _Tile, similarity: np.ndarray) -> pa.Table:
    rows, columns = np.nonzero(similarity)
    matched_rows, counts = np.unique(rows, return_counts=True)
    left_ids, right_ids = tile.numbers("doc_id")
    return pa.table(
        {
            "doc_id": left_ids[matched_rows],
            "partners": to_list_array(right_ids[columns], lengths_to_offsets(counts)),
            "similarities": to_list_array(
                similarity[rows, columns], lengths_to_offsets(counts)
            ),
        }
    )
