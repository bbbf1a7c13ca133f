"""Helpers for building small synthetic test corpora."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash",
    "row",
    "runs",
    "lines",
    "term",
    "position",
    "score",
    "start",
    "digest",
    "size",
    "sieve_word",
    "is_first",
    "ids",
    "file",
    "label",
    "count",
    "drawn",
    "list_position",
    "part",
)


def random_words(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    """Sample words uniformly from a fixed vocabulary."""
    rng = random.Random(seed)
    return [_make_word(rng.randrange(vocab_size)) for _ in range(count)]


def prose(seed: int, count: int = 40) -> str:
    """Generate a single line of ``count`` random words, grouped into sentences."""
    words = random_words(seed, count)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(None).cast("string") for name in CONFLICTING_COLUMNS}
    )


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra null columns to test for name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(spark.createDataFrame(table)).repartition(
        partitions
    )


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows with null, empty, blank, duplicate and very long texts, and extreme or null ids."""
    long_text = "\n".join(prose(9000 + i, 50) for i in range(long_text_words // 50))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n "),
        (9004, "Tiny"),
        (9005, prose(8001)),
        (9005, prose(8001)),
        (-(2**63), "Ünïcödé ÀÉ 漢字 🌾 end\x00"),
        (2**63 - 1, long_text),
        (None, prose(8002)),
    ]


def normalize_rows(rows: list[tuple]) -> list[tuple[int, str]]:
    """Drop rows with a null id and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def _make_word(word_id: int) -> str:
    letters = string.ascii_lowercase
    return (
        "".join(letters[word_id // 26**i % 26] for i in range(3))
        + "eton"[: word_id % 5]
    )
