"""Small-file I/O and directory listing for any filesystem in the cluster's Hadoop configuration."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority Spark would use."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all paths matching a glob, including nested files."""
    fs, hadoop_path = _locate(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique subdirectory that is deleted on application exit, leaving its parent."""
    path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_names_df(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``name`` of each directory entry, including files that Spark's readers skip.

    As with the file listing for a regular scan, the data stays in the JVM.
    """
    fs, hadoop_path = _locate(spark, folder)
    jvm = spark._jvm
    to_scala_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray
    paths = to_scala_seq(
        jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    )
    joined_paths = paths.addString(jvm.scala.collection.mutable.StringBuilder(), "\0")
    path_strings = to_scala_seq(
        jvm.java.util.regex.Pattern.compile("\0").split(joined_paths)
    )
    dataset = spark._jsparkSession.createDataset(
        path_strings, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).selectExpr(
        "substring_index(value, '/', -1) AS name"
    )


def parquet_row_groups(spark: SparkSession, folder: str) -> Iterator[tuple[int, int]]:
    """Yield the row count and uncompressed byte size of each row group, reading footers lazily."""
    read_footer = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter
    fs, hadoop_path = _locate(spark, folder)
    for status in fs.listStatus(hadoop_path):
        if status.getPath().getName().endswith(".parquet"):
            for row_group in (
                read_footer(fs.getConf(), status.getPath()).getBlocks().toArray()
            ):
                yield row_group.getRowCount(), row_group.getTotalByteSize()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small binary file."""
    with _create_atomically(spark, path) as stream:
        stream.write(bytearray(content))


def concat_part_files(
    spark: SparkSession, path: str, before: str, folder: str, after: str
) -> None:
    """Atomically stream ``before``, the part files in ``folder`` and ``after`` into one file."""
    part_names = [
        name for name in list_names(spark, folder) if name.startswith("part-")
    ]
    with _create_atomically(spark, path) as stream:
        stream.write(bytearray(before.encode()))
        for name in sorted(part_names, key=len):
            fs, hadoop_path = _locate(spark, f"{folder}/{name}")
            with closing(fs.open(hadoop_path)) as part_stream:
                part_stream.transferTo(stream)
        stream.write(bytearray(after.encode()))


@contextmanager
def _create_atomically(spark: SparkSession, path: str) -> Iterator:
    fs, hadoop_path = _locate(spark, path)
    _, temp_path = _locate(spark, f"{path}.{uuid.uuid4().hex}.pending")
    with closing(fs.create(temp_path, False)) as stream:
        yield stream
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")
