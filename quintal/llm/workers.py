"""Helpers for running NumPy and Arrow code on executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quintal import filesystem
from quintal.scratch import create_scratch_dir

# Intermediate arrays can use up to about 40 times as much memory as the input text.
SLICE_SIZE = 2 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SOURCE_ARCHIVE = "quintal-sources.zip"


def prepare_session(spark: SparkSession) -> None:
    """Make Quintal importable on every executor and cap the Arrow batch size in bytes.

    A batch size already configured on the session is not overridden.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * SLICE_SIZE)
    if any(name.endswith(_SOURCE_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{create_scratch_dir(spark, 'sources')}/{_SOURCE_ARCHIVE}"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray],
    limit: int = SLICE_SIZE,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose total size, excluding the first row, is below ``limit``."""
    for batch in batches:
        slice_ids = np.cumsum(get_row_sizes(batch), dtype=np.int64) // limit
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, length in zip(starts, lengths):
            yield batch.slice(start, length)
        pa.default_memory_pool().release_unused()


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into size-bounded slices, measured by the byte length of ``text``."""
    return slice_batches(
        batches, lambda batch: pc.binary_length(batch["text"]).to_numpy(), limit
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    limit: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to size-bounded Arrow batches of a DataFrame with a ``text`` column."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(func, slice_text_batches(batches, limit)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Group rows by ``key`` and apply ``func`` to each group. The caller must bound group size.

    Unlike ``applyInArrow``, this transfers many groups per batch, which helps when most are small.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            table = pa.concat_tables([*pending, pa.table(batch)])
            group_ends = pc.run_end_encode(
                table[key].combine_chunks()
            ).run_ends.to_pylist()
            groups = [
                table[start:end] for start, end in zip([0, *group_ends], group_ends)
            ]
            pending = groups[-1:]
            yield from process_groups(groups[:-1])
        yield from process_groups(pending)

    def process_groups(groups: list[pa.Table]) -> list[pa.RecordBatch]:
        non_empty = list(filter(len, map(func, groups)))
        return (
            pa.concat_tables(non_empty).combine_chunks().to_batches()
            if non_empty
            else []
        )

    prepare_session(df.sparkSession)
    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )
