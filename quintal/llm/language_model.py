"""Score documents with a log-bilinear language model trained on the corpus itself.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The
vocabulary is an unbounded table of token counts. The network predicts output *units*: each of the
most frequent tokens has its own unit, and the rest are grouped into classes by their first and last
character. A token's probability within its unit is count / mass. Each class reserves mass for
unseen tokens according to its number of singletons. Token probabilities sum to 1.

Only the vocabulary head, a fixed number of short, frequent tokens, is broadcast. Counts for the
tail come from a join, which is not skewed because the hot keys are in the head. As context, each
head token has its own embedding, while tail tokens use their class embedding.

Edge cases: documents are read as described in ``quintal.llm.documents``. Every row is counted and
scored without truncation or deduplication. A null or empty text yields only the end token.
Frequency ties are broken lexicographically. With an empty training corpus, all tokens are unseen.
Empty input produces an empty result.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    desc,
    inline,
    left,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    right,
    when,
    xxhash64,
)

from quintal.llm.arrays import to_list_array, lengths_to_offsets, row_sums, split_words
from quintal.llm.bilinear import Parameters, AdaGradTrainer
from quintal.llm.documents import texts
from quintal.llm.workers import map_texts, prepare_session, slice_text_batches
from quintal.scratch import materialize

END_TOKEN = ""
# Relative share of the training texts in each phase. Within a phase, each task trains a model
# replica and the replicas are then averaged. The short early phases keep them from diverging.
PHASE_WEIGHTS = (1, 3, 12)
_MAX_HEAD_TOKEN_LENGTH = 64
_COUNTS_PER_MERGE = 1_000_000
_ROWS_PER_BLOCK = 1024
_BLOCK_SCHEMA = "block long, examples long, places binary, values binary"


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model hyperparameters, all independent of the corpus size."""

    context: int = 3
    dimensions: int = 16
    word_units: int = 128
    class_units: int = 192
    head_tokens: int = 200_000
    seed: int = 0


class Lexicon:
    """The vocabulary lookup tables that are broadcast to tasks.

    The units are the end token, the ``words``, one of the ``classes`` per shape, and a final
    fallback class. ``masses`` holds each unit's weight, of which ``unseen`` is reserved for unseen
    tokens. ``token_units`` holds the class unit of each head token that is not in ``words``.
    """

    def __init__(
        self, head: pa.Table, words: pa.Table, classes: pa.Table, num_texts: int
    ):
        word_masses = np.append(max(num_texts, 1), words["count"].to_numpy())
        self.unseen = np.append(
            np.zeros(len(word_masses)), classes["seen_once"].to_numpy() + 1
        )
        self.masses = np.append(word_masses, classes["count"].to_numpy()) + self.unseen
        self._texts_seen = num_texts
        self._words = pa.array(words["token"].to_pylist(), pa.string())
        self._shapes = classes["shape"].combine_chunks()[:-1]
        self._ranks = {
            token: rank for rank, token in enumerate(head["token"].to_numpy())
        }
        self._counts = np.append(head["count"].to_numpy(), -1)
        self.token_units = self._units(
            pa.array(list(self._ranks)[len(words) :], pa.string())
        )

    def tokenize(
        self, column: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """Return the tokens (including end tokens), their units and the per-text offsets."""
        words, offsets = split_words(pc.ascii_lower(column))
        encoded = words.dictionary_encode()
        dictionary = encoded.dictionary
        indices = np.insert(encoded.indices.to_numpy(), offsets[1:], len(dictionary))
        return (
            pa.DictionaryArray.from_arrays(
                indices, pa.concat_arrays([dictionary, pa.array([END_TOKEN])])
            ),
            np.append(self._units(dictionary), 0)[indices],
            offsets + np.arange(len(offsets)),
        )

    def look_up(
        self, tokens: pa.DictionaryArray, units: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return input embedding indices and training counts; tail tokens get their unit and -1."""
        dictionary = tokens.dictionary.to_numpy(zero_copy_only=False)
        ranks = np.array([self._ranks.get(token, -1) for token in dictionary], np.int32)
        ranks = ranks[tokens.indices.to_numpy()]
        embedding_indices = ranks + (len(self.masses) + 1 - len(self._words))
        return (
            np.where(ranks >= len(self._words), embedding_indices, units),
            np.where(units == 0, self._texts_seen, self._counts[ranks]),
        )

    def _units(self, words: pa.Array) -> np.ndarray:
        shapes = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, 1), pc.utf8_slice_codeunits(words, -1), ""
        )
        class_indices = pc.index_in(shapes, self._shapes).fill_null(len(self._shapes))
        units = pc.coalesce(
            pc.index_in(words, self._words), pc.add(class_indices, len(self._words))
        )
        return units.to_numpy() + 1


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds the count of each distinct training token."""

    vocabulary: DataFrame
    total_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    parameters: Parameters

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        settings: LanguageModelSettings = LanguageModelSettings(),
    ) -> "LanguageModel":
        """Build the vocabulary from all documents, then train on them for one epoch."""
        prepare_session(documents.sparkSession)
        corpus = texts(documents)
        partial_counts = corpus.select("text").mapInArrow(
            _count_tokens, "token string, count long"
        )
        vocabulary = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        totals = vocabulary.agg(
            *_class_aggregates(),
            F.count("*").alias("distinct"),
            F.max(when(col("token") == END_TOKEN, col("count"))).alias("texts"),
        ).first()
        lexicon = _build_lexicon(vocabulary, totals.asDict(), settings)
        parameters = _fit(corpus, lexicon, settings)
        return cls(vocabulary, totals["count"], totals["distinct"], lexicon, parameters)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's doc_id, n_tokens, n_known, base_score, score and perplexity.

        ``score`` is the model's log10 probability of the text. ``base_score`` is the log10
        probability under a unigram model with add-one smoothing over the same counts. ``n_known``
        counts the tokens seen in training.
        """
        scored = self._score_with_head(texts(documents))
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
        tail_corrections = (
            scored.select("row", inline("rare"))
            .join(self.vocabulary, "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("more_known"),
                F.sum(log10(col("count") + 1)).alias("more_base"),
                F.sum(log10(col("count") / col("assumed"))).alias("more_score"),
            )
        )
        log_normalizer = math.log10(self.total_tokens + self.distinct_tokens + 1)
        base_score = col("base") + col("more_base") - col("n_tokens") * log_normalizer
        score = col("score") + col("more_score")
        return (
            scored.drop("rare")
            .join(tail_corrections, "row", "left")
            .fillna(0)
            .select(
                "doc_id",
                "n_tokens",
                (col("n_known") + col("more_known")).alias("n_known"),
                base_score.alias("base_score"),
                score.alias("score"),
                F.pow(10, -score / col("n_tokens")).alias("perplexity"),
            )
        )

    def _score_with_head(self, corpus: DataFrame) -> DataFrame:
        """Score texts treating tail tokens as unseen, and list those tokens for later correction."""
        model_broadcast = corpus.sparkSession.sparkContext.broadcast(
            (self.lexicon, self.parameters)
        )

        def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            lexicon, model = model_broadcast.value
            tokens, units, offsets = lexicon.tokenize(batch["text"])
            inputs, counts = lexicon.look_up(tokens, units)
            is_tail = counts < 0
            weights = np.where(is_tail, lexicon.unseen[units], np.maximum(counts, 1))
            unit_log_probs = model.log_probabilities(
                model.histories(inputs, offsets), units
            ) / np.log(10)
            tail_tokens = pa.StructArray.from_arrays(
                [
                    tokens.filter(is_tail).dictionary_decode(),
                    weights[is_tail].astype(np.int64),
                ],
                ["token", "assumed"],
            )
            return pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": np.diff(lengths_to_offsets(counts > 0)[offsets]),
                    "base": row_sums(np.log10(np.maximum(counts, 0) + 1), offsets),
                    "score": row_sums(
                        unit_log_probs + np.log10(weights / lexicon.masses[units]),
                        offsets,
                    ),
                    "rare": to_list_array(
                        tail_tokens, lengths_to_offsets(is_tail)[offsets]
                    ),
                }
            )

        schema = (
            "doc_id long, n_tokens long, n_known long, base double, score double,"
            " rare array<struct<token: string, assumed: long>>"
        )
        return map_texts(corpus, score_batch, schema)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts, pre-aggregated across batches before the shuffle."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(partial_counts).group_by(
            "token", use_threads=False
        )
        return (
            grouped.aggregate([("count", "sum")])
            .rename_columns(["token", "count"])
            .to_batches()
        )

    partial_counts = []
    for batch in slice_text_batches(batches):
        if sum(map(len, partial_counts)) > _COUNTS_PER_MERGE:
            yield from merge_counts(partial_counts)
            partial_counts = []
        token_counts = pc.value_counts(split_words(pc.ascii_lower(batch["text"]))[0])
        partial_counts.append(
            pa.record_batch(token_counts.flatten(), ["token", "count"])
        )
        partial_counts.append(
            pa.record_batch({"token": [END_TOKEN], "count": [len(batch)]})
        )
    if partial_counts:
        yield from merge_counts(partial_counts)


def _class_aggregates() -> list[Column]:
    return [
        coalesce(F.sum("count"), lit(0)).alias("count"),
        count_if((col("count") == 1) & (col("token") != END_TOKEN)).alias("seen_once"),
    ]


def _build_lexicon(
    vocabulary: DataFrame, totals: dict[str, int], settings: LanguageModelSettings
) -> Lexicon:
    tokens = vocabulary.filter(col("token") != END_TOKEN)
    short_tokens = tokens.filter(octet_length("token") <= _MAX_HEAD_TOKEN_LENGTH)
    # Pre-filter by count so that the final top-k merge task does not grow with the corpus.
    frequent_tokens = short_tokens.filter(
        col("count") >= _min_head_count(short_tokens, settings.head_tokens)
    )
    head = (
        frequent_tokens.orderBy(desc("count"), "token")
        .limit(settings.head_tokens)
        .toArrow()
    )
    words = head.slice(0, settings.word_units)
    classes = (
        tokens.filter(~col("token").isin(words["token"].to_pylist()))
        .groupBy(concat(left("token", lit(1)), right("token", lit(1))).alias("shape"))
        .agg(*_class_aggregates())
        .orderBy(desc("count"), "shape")
        .limit(settings.class_units)
        .toArrow()
        .to_pydict()
    )
    num_texts = totals["texts"] or 0
    word_counts = words["count"].to_pylist()
    classes["shape"].append("")
    classes["count"].append(
        totals["count"] - num_texts - sum(word_counts + classes["count"])
    )
    assigned_singletons = word_counts.count(1) + sum(classes["seen_once"])
    classes["seen_once"].append(totals["seen_once"] - assigned_singletons)
    return Lexicon(head, words, pa.table(classes), num_texts)


def _min_head_count(tokens: DataFrame, head_tokens: int) -> int:
    """Return the largest power of two reached by at least ``head_tokens`` counts, or 1 if none."""
    histogram = tokens.groupBy(length(F.bin("count")) - 1).count().collect()
    for exponent, count in sorted(histogram, reverse=True):
        head_tokens -= count
        if head_tokens <= 0:
            return 2**exponent
    return 1


def _fit(
    corpus: DataFrame, lexicon: Lexicon, settings: LanguageModelSettings
) -> Parameters:
    noise_probs = lexicon.masses / lexicon.masses.sum()
    model = Parameters.initial(
        noise_probs,
        len(lexicon.token_units),
        settings.context,
        settings.dimensions,
        settings.seed,
    )
    state = model, model.with_values(np.zeros_like(model.flat()))
    broadcast = corpus.sparkSession.sparkContext.broadcast
    lexicon_broadcast = broadcast(lexicon)
    hash_bucket = pmod(xxhash64("doc_id"), lit(sum(PHASE_WEIGHTS)))
    for first_bucket, num_buckets in zip(
        lengths_to_offsets(PHASE_WEIGHTS).tolist(), PHASE_WEIGHTS
    ):
        state_broadcast = broadcast(state)
        # The AdaGrad accumulators are only needed if another phase follows.
        width = settings.dimensions * (
            1 if first_bucket + num_buckets == sum(PHASE_WEIGHTS) else 2
        )

        def train_partition(
            batches: Iterator[pa.RecordBatch],
            state_broadcast=state_broadcast,
            seed=(settings.seed, first_bucket),
            width=width,
        ):
            seed = [*seed, TaskContext.get().partitionId()]
            trainer = AdaGradTrainer(
                *state_broadcast.value,
                noise_probs,
                lexicon_broadcast.value.token_units,
                seed,
            )
            for batch in slice_text_batches(batches):
                tokens, units, offsets = lexicon_broadcast.value.tokenize(batch["text"])
                trainer.learn(
                    lexicon_broadcast.value.look_up(tokens, units)[0], units, offsets
                )
            trained_rows = _parameters_to_rows(trainer.model, trainer.squares)
            changed_indices = np.flatnonzero(
                (trained_rows != _parameters_to_rows(*state_broadcast.value)).any(
                    axis=1
                )
            )
            yield _pack_blocks(
                changed_indices, trained_rows[changed_indices, :width], trainer.examples
            )

        phase_texts = corpus.filter(
            hash_bucket.between(first_bucket, first_bucket + num_buckets - 1)
        ).select("text")
        row_indices, means = _average_parameters(
            phase_texts.mapInArrow(train_partition, _BLOCK_SCHEMA), width
        )
        state_broadcast.unpersist()
        merged = _parameters_to_rows(*state)
        merged[row_indices, :width] = means
        state = tuple(model.with_values(half.ravel()) for half in np.hsplit(merged, 2))
    return state[0].with_offsets_applied(lexicon.token_units)


def _parameters_to_rows(model: Parameters, accumulators: Parameters) -> np.ndarray:
    """Reshape parameters into embedding-width rows, each followed by its AdaGrad accumulators."""
    width = model.inputs.shape[1]
    flat_arrays = model.flat(), accumulators.flat()
    return np.hstack(
        [
            np.pad(array, (0, -len(array) % width)).reshape(-1, width)
            for array in flat_arrays
        ]
    )


def _pack_blocks(
    row_indices: np.ndarray, rows: np.ndarray, num_examples: int
) -> pa.RecordBatch:
    """Serialize rows into binary blocks that shuffle at just over four bytes per value.

    ``row_indices`` must be sorted in ascending order.
    """
    blocks, starts = np.unique(row_indices // _ROWS_PER_BLOCK, return_index=True)

    def serialize(values: np.ndarray) -> pa.Array:
        return pa.array(
            [chunk.tobytes() for chunk in np.split(values, starts)[1:]], pa.binary()
        )

    return pa.record_batch(
        {
            "block": blocks,
            "examples": np.full(len(blocks), num_examples),
            "places": serialize((row_indices % _ROWS_PER_BLOCK).astype(np.uint16)),
            "values": serialize(rows.astype(np.float32, copy=False)),
        }
    )


def _average_parameters(
    updates: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Average each parameter row over the tasks that updated it, weighted by example count.

    The aggregation runs on the executors so that the driver collects each row only once.
    """

    def average_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros((_ROWS_PER_BLOCK, width)))
        weights = defaultdict(lambda: np.zeros(_ROWS_PER_BLOCK))
        for update in (row for batch in batches for row in batch.to_pylist()):
            row_indices = np.frombuffer(update["places"], np.uint16)
            values = np.frombuffer(update["values"], np.float32).reshape(-1, width)
            sums[update["block"]][row_indices] += (
                values.astype(np.float64) * update["examples"]
            )
            weights[update["block"]][row_indices] += update["examples"]
        for block, block_weights in weights.items():
            row_indices = np.flatnonzero(block_weights)
            means = (
                sums[block][row_indices] / block_weights[row_indices, None]
            ).astype(np.float32)
            yield pa.record_batch(
                {
                    "place": row_indices + block * _ROWS_PER_BLOCK,
                    "means": to_list_array(
                        means.ravel(), np.arange(len(row_indices) + 1) * width
                    ),
                }
            )

    averaged = updates.repartition("block").mapInArrow(
        average_partition, "place long, means array<float>"
    )
    table = averaged.toArrow()
    return table["place"].to_numpy(), pc.list_flatten(
        table["means"]
    ).to_numpy().reshape(-1, width)
