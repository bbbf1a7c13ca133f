"""Corpus operators configured with production settings, run on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)
from tokenizers import Tokenizer

from quintal.llm import (
    chat,
    crf,
    decontamination,
    line_dedup,
    pieces,
    quality,
    vector_search,
)
from quintal.llm.fragments import resolve_tokenizer_path
from quintal.llm.jaccard_join import SimilarityJoin
from quintal.llm.language_model import LanguageModel
from quintal.llm.token_store import TokenStore, write_store
from quintal.operators.sieve import filter_possible_matches, filter_definite_non_matches
from quintal.scratch import create_scratch_dir

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table: documents, labels, benchmark, embeddings or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = table(spark, data_dir, "benchmark")
    documents = table(spark, data_dir, "documents")
    index = decontamination.PositionalIndex.build(documents, only_for=benchmark)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.measure_contamination(index, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each vec_id divisible by 100."""
    vectors = vector_search.to_fixed_point(table(spark, data_dir, "embeddings"))
    index = vector_search.ApproximationFile.build(vectors)
    return index.search(index.vectors.filter(col("vec_id") % 100 == 0), k=10)


def train_quality_model(spark: SparkSession, data_dir: str) -> crf.LinearChainCRF:
    """Train the line classifier, holding out one third of the labels."""
    train_labels = table(spark, data_dir, "labels").filter(_assign_fold(3) != 1)
    return quality.train(table(spark, data_dir, "documents"), train_labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    scored = quality.score(
        table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    held_out = (_assign_fold(3) == 1).alias("held_out")
    n_bad_lines = size("bad_lines").alias("n_bad_lines")
    return scored.select(
        "doc_id", held_out, "score", "predicted", "n_lines", n_bad_lines
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format and re-parse conversations, then hash each one's turns and loss text.

    SHA-256 digests cannot be merged, so the parts of a very long conversation are aggregated back
    into one row. All other conversations are shuffled only once.
    """
    conversations = conversations.select("conv_id", "turn", "role", "text")
    turn_texts = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    content = struct("part", array_join(turn_texts, "").alias("said"), "loss_text")
    count_cols = ["n_turns", "formatted_chars", "n_blocks"]

    def summarize_parts(turns: DataFrame) -> DataFrame:
        return chat.parse_conversations(chat.format_conversations(turns)).select(
            "conv_id",
            size("turns").alias("n_turns"),
            length("formatted").alias("formatted_chars"),
            "n_blocks",
            array(content).alias("of"),
        )

    overflow_turns = conversations.filter(chat.turn_part_index() != 0)
    single_part = summarize_parts(
        filter_definite_non_matches(conversations, overflow_turns, "conv_id")
    )
    reassembled = (
        summarize_parts(
            filter_possible_matches(conversations, overflow_turns, "conv_id")
        )
        .groupBy("conv_id")
        .agg(*map(F.sum, count_cols), sort_array(flatten(collect_list("of"))))
    )
    loss_text = array_join("of.loss_text", "")
    return single_part.union(reassembled).select(
        "conv_id",
        "n_turns",
        sha2(array_join("of.said", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_blocks",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to a store, then fetch them by key and checksum them."""
    documents = table(spark, data_dir, "documents")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_VOCABULARY))
    store = write_store(
        documents, tokenizer, create_scratch_dir(spark, "tokens"), end_id=0
    )
    fetched = TokenStore.open(store.folder).fetch(documents)
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def load_piece_codec() -> pieces.PieceCodec:
    """Load the codec for the SentencePiece vocabulary in TOKENIZER_DIR."""
    return pieces.PieceCodec.from_file(resolve_tokenizer_path(PIECE_VOCABULARY))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they round-trip to its text."""
    return pieces.encode(table(spark, data_dir, "documents"), load_piece_codec())


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any runs of lines that occur earlier in the corpus."""
    return line_dedup.deduplicate_lines(table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    classes = SimilarityJoin.of(table(spark, data_dir, "documents")).classes()
    return classes.select("doc_id", "class_id", "n_links", "class_size")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six of seven folds."""
    documents = table(spark, data_dir, "documents")
    held_out = _assign_fold(7) == 2
    model = LanguageModel.train(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
