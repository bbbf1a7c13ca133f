"""Write a CSV table with a large number of partition directories to a mounted file system.

On such file systems, Spark's writer spawns a process to set permissions on each directory, file and
checksum, and moves directories serially on commit. Here each task writes directly to the target.
"""

import os
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, struct, to_csv

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CHARS_TO_ESCAPE = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_csv(
    df: DataFrame, root: str, partition_by: Sequence[str], options: Mapping[str, str]
) -> None:
    """Write CSV in ``partitionBy`` layout. Each partition key's rows must be contiguous in a task.

    Files are written atomically, and a retried task overwrites the files of its previous attempt.
    """
    data_columns = [name for name in df.columns if name not in partition_by]
    header = f"{','.join(data_columns)}\n".encode()

    def iter_partition_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            keys, lines = batch.select(partition_by), batch["csv_line"].to_pylist()
            run_ends = (
                pc.run_end_encode(column).run_ends.to_pylist()
                for column in keys.columns
            )
            ends = sorted(set().union(*run_ends))
            starts = [0, *ends][:-1]
            for key, start, end in zip(
                keys.take(starts).to_pylist(), starts, ends, strict=True
            ):
                yield key, b"".join(lines[start:end])

    def format_partition_dir(column: str, value: str | None) -> str:
        escaped = _CHARS_TO_ESCAPE.sub(
            lambda match: f"%{ord(match[0]):02X}", value or _NULL_PARTITION
        )
        return f"{column}={escaped}"

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        file_name = f"part-{task.partitionId():05d}-c000.csv"
        for key, chunks in groupby(
            iter_partition_chunks(batches), lambda chunk: chunk[0]
        ):
            directory = os.path.join(
                root, *(format_partition_dir(*entry) for entry in key.items())
            )
            os.makedirs(directory, exist_ok=True)
            temp_path = f"{directory}/.{file_name}.{task.taskAttemptId()}.pending"
            with open(temp_path, "wb") as file:
                file.write(header)
                file.writelines(csv_bytes for _, csv_bytes in chunks)
            os.replace(temp_path, f"{directory}/{file_name}")
        yield from ()

    os.makedirs(root, exist_ok=True)
    line = concat(to_csv(struct(*data_columns), dict(options)), lit("\n")).cast(
        "binary"
    )
    partition_values = (col(column).cast("string") for column in partition_by)
    df.select(*partition_values, line.alias("csv_line")).mapInArrow(
        write_batches, "written int"
    ).collect()
