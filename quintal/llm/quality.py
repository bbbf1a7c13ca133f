"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each non-blank line is represented by its own features and those of the previous and next lines.
The CRF predicts the probability that each line is good, and a document's score is the mean of these
probabilities, weighted by line length. Scores depend only on the text.

Edge cases: documents are read as described in ``quintal.llm.documents``, and each row is scored
independently, in full and without a shuffle. Null, empty or blank text scores 0. Labels other than
0 and 1 are ignored, as are ids with conflicting labels; with no labelled text, every line scores
0.5. A score of exactly 0.5 is accepted. An empty table produces an empty result.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from quintal.llm import crf
from quintal.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    split_words,
    unpack_bytes,
)
from quintal.llm.documents import DOCUMENT_KEY, select_keyed_texts, exclude_documents
from quintal.llm.workers import map_texts
from quintal.scratch import materialize

MAX_TRAINING_DOCUMENTS = 5_000
MAX_TRAINING_LINES = 100_000
ACCEPTANCE_THRESHOLD = 0.5
_CHAIN_LINES = 32
_L2_PENALTY = 1e-4

# The fraction of a line's bytes in each of these classes is a feature. The remaining bytes
# (lowercase and non-ASCII letters) fall into a default class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    ".,;:'\"-()",
    "!?",
    "|/\\<>[]{}=_",
    "#$%&*+@^`~",
)
_CLASS_BY_BYTE = {
    ord(c): class_id for class_id, chars in enumerate(_BYTE_CLASSES, 1) for c in chars
}
_BYTE_CLASS_LOOKUP = np.array(
    [_CLASS_BY_BYTE.get(byte, 0) for byte in range(256)], np.uint8
)
_NUM_LINE_FEATURES = len(_BYTE_CLASSES) + 6


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> crf.LinearChainCRF:
    """Fit the CRF on at most ``max_lines`` lines from at most ``max_documents`` labelled documents.

    ``labels`` has doc_id and quality columns; documents are sampled by a hash of the id. Lines
    inherit their document's label. Documents are concatenated and split into fixed-length chains,
    so that the CRF also sees transitions between good and bad text.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(
            F.min("quality").cast("long").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter(col("label") == col("highest"))
        .orderBy(*sample_order)
        .limit(max_documents)
    )
    labelled_documents = select_keyed_texts(documents).join(
        broadcast(sampled_labels), "doc_id"
    )
    schema = (
        "doc_id long, text_hash long, label long, line long, features array<double>"
    )
    lines = map_texts(labelled_documents, _extract_training_lines, schema)
    lines = lines.orderBy(*sample_order, "text_hash", "line").limit(max_lines).toArrow()

    features = (
        lines["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_LINE_FEATURES)
    )
    offsets = np.append(np.arange(0, len(features), _CHAIN_LINES), len(features))
    return crf.fit(
        _add_context_features(features, offsets),
        lines["label"].to_numpy(),
        offsets,
        _L2_PENALTY,
    )


def score(documents: DataFrame, model: crf.LinearChainCRF) -> DataFrame:
    """Return each row's document key, score, predicted (1 if accepted), n_lines and ``bad_lines``.

    ``bad_lines`` holds the zero-based line numbers of lines that are more likely bad than good.
    Blank lines count towards the numbering.
    """

    def score_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        lines, line_numbers, offsets = _extract_non_blank_lines(rows["text"])
        good_probs = model.marginals(
            _add_context_features(_extract_line_features(lines), offsets), offsets
        )
        lengths = pc.utf8_length(lines).to_numpy()
        scores = row_sums(good_probs * lengths, offsets) / np.maximum(
            row_sums(lengths, offsets), 1
        )
        is_bad = good_probs < ACCEPTANCE_THRESHOLD
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "text_hash": rows["text_hash"],
                "score": scores,
                "predicted": (scores >= ACCEPTANCE_THRESHOLD).astype(np.int32),
                "n_lines": np.diff(offsets),
                "bad_lines": to_list_array(
                    line_numbers[is_bad], lengths_to_offsets(is_bad)[offsets]
                ),
            }
        )

    schema = (
        "doc_id long, text_hash long, score double, predicted int, n_lines long,"
        " bad_lines array<long>"
    )
    return map_texts(select_keyed_texts(documents), score_batch, schema)


def drop_rejected(documents: DataFrame, model: crf.LinearChainCRF) -> DataFrame:
    """Return the rows accepted by the model, preserving all columns."""
    rejected = score(documents, model).filter(col("predicted") == 0)
    return exclude_documents(documents, materialize(rejected.select(*DOCUMENT_KEY)))


def _extract_training_lines(rows: pa.RecordBatch) -> pa.RecordBatch:
    lines, line_numbers, offsets = _extract_non_blank_lines(rows["text"])
    features = to_list_array(
        _extract_line_features(lines).ravel(),
        np.arange(len(lines) + 1) * _NUM_LINE_FEATURES,
    )
    line_rows = rows.select([*DOCUMENT_KEY, "label"]).take(
        offsets_to_row_indices(offsets)
    )
    return line_rows.append_column("line", pa.array(line_numbers)).append_column(
        "features", features
    )


def _extract_non_blank_lines(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the trimmed non-blank lines, their line numbers and the per-document offsets."""
    line_lists = pc.split_pattern(texts, "\n")
    offsets = lengths_to_offsets(pc.list_value_length(line_lists).to_numpy())
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    line_numbers = np.arange(len(lines)) - offsets[offsets_to_row_indices(offsets)]
    is_non_blank = pc.binary_length(lines).to_numpy() > 0
    return (
        lines.filter(is_non_blank),
        line_numbers[is_non_blank],
        lengths_to_offsets(is_non_blank)[offsets],
    )


def _extract_line_features(lines: pa.Array) -> np.ndarray:
    """Return one feature vector per line, with each feature scaled to roughly unit range."""
    data, byte_offsets = unpack_bytes(lines)
    byte_lengths = np.diff(byte_offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(np.arange(len(lines)) * num_classes, byte_lengths)
    bin_indices += np.frombuffer(data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8)
    class_counts = np.bincount(bin_indices, minlength=len(lines) * num_classes).reshape(
        -1, num_classes
    )

    words, word_offsets = split_words(lines)
    word_counts = np.diff(word_offsets)
    line_word_keys = (
        offsets_to_row_indices(word_offsets) << 32
        | words.dictionary_encode().indices.to_numpy()
    )

    def compute_adjacent_duplicate_ratio(keys: np.ndarray) -> np.ndarray:
        duplicates = keys[1:][keys[1:] == keys[:-1]]
        return np.bincount(duplicates >> 32, minlength=len(lines)) / word_counts

    return np.column_stack(
        [
            np.sqrt(class_counts[:, 1:] / byte_lengths[:, None]),
            np.log(word_counts) / 5,
            np.log(byte_lengths / word_counts) / 2,
            compute_adjacent_duplicate_ratio(line_word_keys),
            compute_adjacent_duplicate_ratio(np.sort(line_word_keys)),
            np.isin(data[byte_offsets[:-1]], list(string.ascii_lowercase.encode())),
            np.isin(data[byte_offsets[1:] - 1], list(b'.?"')),
        ]
    )


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate a bias term with the features of the current, previous and next lines.

    At chain boundaries, a line's own features replace those of the missing neighbour.
    """
    line_idx = np.arange(len(features))
    chain_idx = offsets_to_row_indices(offsets)
    prev_idx = np.maximum(line_idx - 1, offsets[chain_idx])
    next_idx = np.minimum(line_idx + 1, offsets[chain_idx + 1] - 1)
    return np.column_stack(
        [np.ones(len(features)), features, features[prev_idx], features[next_idx]]
    )
