"""Input handling shared by all operators that read a table of documents.

Only ``doc_id`` and ``text`` are inspected, so other columns may have any name and content.
A null text is treated as empty. Rows with a null id are dropped, as results cannot refer to them.
Operators that need to distinguish documents use id and text as a composite key: rows that match on
both are one document, and different texts with the same id are different documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from quintal.operators.sieve import filter_possible_matches, filter_definite_non_matches

DOCUMENT_KEY = ["doc_id", "text_hash"]


def texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select non-null ``doc_id`` and ``text`` columns, plus extra expressions over the input."""
    valid_documents = documents.filter(col("doc_id").isNotNull())
    return valid_documents.select(
        col("doc_id").cast("long").alias("doc_id"), _text().alias("text"), *extra_cols
    )


def select_keyed_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the same columns as ``texts``, plus the ``text_hash`` part of the document key."""
    return texts(documents, xxhash64(_text()).alias("text_hash"), *extra_cols)


def split_affected_rows(
    documents: DataFrame, affected_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a table by the ids in ``affected_ids``, without a shuffle.

    Returns the possibly affected rows, as keyed texts with the input columns packed into a ``row``
    struct, followed by all other rows, unchanged.
    """
    keyed_documents = select_keyed_texts(documents, struct("*").alias("row"))
    return (
        filter_possible_matches(keyed_documents, affected_ids, "doc_id"),
        filter_definite_non_matches(keyed_documents, affected_ids, "doc_id").select(
            "row.*"
        ),
    )


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``excluded_keys``.

    ``excluded_keys`` is read three times, so it should be materialized.
    """
    candidates, unaffected = split_affected_rows(documents, excluded_keys)
    return unaffected.union(
        candidates.join(excluded_keys, DOCUMENT_KEY, "left_anti").select("row.*")
    )


def _text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))
