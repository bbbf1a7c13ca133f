"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns. Rows with a null doc_id are dropped up front, null
text is treated as empty, and an empty table passes through. See each operator for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quintal.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    pieces,
    quality,
    queries,
)
from quintal.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a line classifier trained on the labelled documents in ``sf_dir``."""
    return quality.drop_rejected(docs, queries.train_quality_model(spark, sf_dir))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left empty."""
    deduped_df = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token IDs, with a round-trip decoding check."""
    return pieces.encode(docs, queries.load_piece_codec())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
