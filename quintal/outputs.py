"""Versioned job outputs with atomic commits.

An output is a directory of named tables and documents::

    <root>/<name>/version=<id>/...     written by Spark
    <root>/_versions/<id>.<kind>       commit marker, written last; makes the version visible

Every write goes to new directories, so a job can read the version it is replacing, readers never
see partial writes from an interrupted job, and nothing is ever deleted. Each output supports only
one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, btrim, col, concat_ws, lit, to_json, when
from pyspark.sql.types import StructType

from quintal import filesystem, small_files
from quintal.errors import InputError
from quintal.functions.calendar import month_key
from quintal.scratch import materialize, create_scratch_dir

_FULL, _ADDED = "full", "added"
_MONTH = "arrival_month"

# RFC 4180 CSV that round-trips exactly. Quoted line breaks make a CSV file
# unsplittable, so each file is kept small enough for a single task.
_CSV = {"header": "true", "escape": '"', "lineSep": "\n"}
CSV_READ_OPTIONS = _CSV | {"multiLine": "true"}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV
    | {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "1000000",
    },
}
# With a null sentinel absent from the data, an empty field reads as null and a quoted one as "".
_READ_OPTIONS = {"parquet": {}, "csv": CSV_READ_OPTIONS | {"nullValue": chr(0xFFFF)}}


def _version_path(root: str, name: str, version: str) -> str:
    return f"{root}/{name}/version={version}"


def _document_path(root: str, file_name: str, version: str) -> str:
    return f"{_version_path(root, file_name.partition('.')[0], version)}/{file_name}"


def _resolve_table_paths(
    root: str, name: str, versions: Sequence[str], metadata: dict
) -> list[str]:
    """Return a table's paths for ``versions``, plus month partitions retained from older ones."""
    retained = metadata.get("kept_months", {})
    return [
        *(
            f"{_version_path(root, name, version)}/{month}"
            for month, version in retained.items()
        ),
        *(_version_path(root, name, version) for version in versions),
    ]


def _scan(
    spark: SparkSession, root: str, name: str, versions: Sequence[str], metadata: dict
) -> DataFrame:
    """Read the given versions of a table, with ``version`` as the last column."""
    schema = StructType.fromJson(metadata["schema"]).add("version", "string")
    return (
        spark.read.format(metadata["format"])
        .options(basePath=f"{root}/{name}", **_READ_OPTIONS[metadata["format"]])
        .schema(schema)
        .load(_resolve_table_paths(root, name, versions, metadata))
        .select(*schema.names)
    )


class PendingVersion:
    """An uncommitted version. ``notes`` holds JSON metadata that is committed with it."""

    def __init__(self, spark: SparkSession, root: str, version: str):
        self._spark = spark
        self._root = root
        self._version = version
        self.tables: dict[str, dict] = {}
        self.notes: dict[str, object] = {}

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a Parquet table."""
        self._write(name, df, "parquet", partition_by)

    def write_by_month(self, name: str, df: DataFrame, gather: bool = True) -> None:
        """Write a Parquet table partitioned by the month of ``arrival_date``.

        ``gather`` rebalances by month, which minimizes the file count but shuffles several times
        the bytes written. Otherwise each task writes one file per month it holds.
        """
        keyed = df.withColumn(_MONTH, month_key("arrival_date"))
        self._write(
            name,
            keyed.hint("rebalance", _MONTH) if gather else keyed,
            "parquet",
            [_MONTH],
        )

    def write_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write CSV files with headers. Reading them in file name order preserves sort order."""
        self._write(name, df, "csv", partition_by)

    def write_csv_folders(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Write CSV with many partitions. Each task's rows must be sorted by ``partition_by``."""
        location = filesystem.qualify_path(
            self._spark, _version_path(self._root, name, self._version)
        )
        if location.startswith("file:"):
            root = location.removeprefix("file:")
            small_files.write_csv(df, root, partition_by, _WRITE_OPTIONS["csv"])
            self.tables[name] = {"format": "csv", "schema": df.schema.jsonValue()}
        else:
            self.write_csv(name, df, partition_by)

    def write_document(self, file_name: str, text: str) -> None:
        """Write one small text file."""
        path = _document_path(self._root, file_name, self._version)
        filesystem.write_text(self._spark, path, text)

    def write_json(
        self,
        file_name: str,
        fields: Mapping[str, object],
        array_key: str,
        df: DataFrame,
    ) -> None:
        """Write a JSON object whose last field is an array built from a column of distinct strings.

        Spark sorts and encodes the array. It is never held in memory, so it can be any size.
        """
        value = col(df.columns[0])
        encoded = btrim(to_json(array(value)), lit("[]"))
        comma = when(value < df.select(F.max(value)).scalar(), ",")
        parts_dir = f"{create_scratch_dir(self._spark, 'list')}/lines"
        df.orderBy(value).select(concat_ws("", lit("    "), encoded, comma)).write.text(
            parts_dir
        )
        template = json.dumps({**fields, array_key: []}, indent=2, default=str)
        prefix, _, suffix = template.rpartition("[]")
        path = _document_path(self._root, file_name, self._version)
        filesystem.concat_part_files(
            self._spark, path, f"{prefix}[\n", parts_dir, f"  ]{suffix}\n"
        )

    def read(self, name: str) -> DataFrame:
        """Read back a table from this pending version, for validation or further processing."""
        df = _scan(self._spark, self._root, name, [self._version], self.tables[name])
        return df.drop("version", _MONTH)

    def _write(
        self, name: str, df: DataFrame, fmt: str, partition_by: Sequence[str]
    ) -> None:
        writer = (
            df.write.format(fmt)
            .options(**_WRITE_OPTIONS[fmt])
            .partitionBy(*partition_by)
        )
        writer.save(_version_path(self._root, name, self._version))
        self.tables[name] = {"format": fmt, "schema": df.schema.jsonValue()}


class Output:
    """The published state of one job, stored in its own directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def child(self, name: str) -> "Output":
        """Return the output in a subdirectory, for runs that consist of several jobs."""
        return Output(self.spark, f"{self.root}/{name}")

    def replace(self) -> AbstractContextManager[PendingVersion]:
        """Open a version that supersedes all earlier ones, committed if the block succeeds."""
        return self._draft(_FULL)

    def append(self) -> AbstractContextManager[PendingVersion]:
        """Open a version that appends rows to each table, committed if the block succeeds."""
        return self._draft(_ADDED)

    def publish(
        self, name: str, df: DataFrame, by_month: bool = False, **notes: object
    ) -> DataFrame:
        """Replace the output with a single table and read it back."""
        with self.replace() as pending:
            (pending.write_by_month if by_month else pending.write_table)(name, df)
            pending.notes.update(notes)
        return pending.read(name)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        by_month: bool = False,
        **notes,
    ) -> None:
        """Upsert rows into an output that contains only this table.

        Unmatched existing rows are rewritten along with ``df`` as plain Parquet. With ``by_month``,
        only the month partitions present in ``df`` are rewritten and the rest are retained;
        ``keys`` must then include ``arrival_date``.
        """
        if by_month and "arrival_date" not in keys:
            raise InputError("An upsert by month needs arrival_date among its keys.")
        partitions: dict[str, str] = {}
        if self.exists():
            df, months = materialize(df), None
            # A month may span appended versions, so those tables are rewritten in full.
            if by_month and len(self._whole_versions()) == 1:
                month_rows = df.select(month_key("arrival_date")).distinct().collect()
                if all(month is not None for (month,) in month_rows):
                    months = [month for (month,) in month_rows]
                    partitions = self._month_folders(name)
            existing_df = self.read(name, months=months)
            join_condition = [existing_df[key].eqNullSafe(df[key]) for key in keys]
            df = df.unionByName(existing_df.join(df, join_condition, "left_anti"))
        with self.replace() as pending:
            (pending.write_by_month if by_month else pending.write_table)(name, df)
            if partitions:
                for month in months:
                    partitions.pop(f"{_MONTH}={month}", None)
                pending.tables[name]["kept_months"] = partitions
            pending.notes.update(notes)

    def compact(self) -> None:
        """Compact multi-version Parquet tables into one version to reduce file listing cost.

        Rows, notes and month partitioning are preserved, and no files are deleted. Incremental
        reads ``after`` an earlier version will then return every row.
        """
        if len(self.versions()) < 2:
            return
        manifest = self._manifest()
        if any(
            metadata["format"] != "parquet" for metadata in manifest["tables"].values()
        ):
            raise InputError(f"{self.root} holds CSV files, which are not compacted.")
        with self.replace() as pending:
            for name, metadata in manifest["tables"].items():
                by_month = _MONTH in StructType.fromJson(metadata["schema"]).names
                (pending.write_by_month if by_month else pending.write_table)(
                    name, self.read(name)
                )
            pending.notes.update(manifest["notes"])

    def exists(self) -> bool:
        """Whether anything has been published."""
        return bool(self._markers())

    def versions(self) -> list[str]:
        """Return the versions in the current snapshot, oldest first. Any others may be archived."""
        tables = self._manifest()["tables"].values() if self.exists() else ()
        retained = {
            version
            for table in tables
            for version in table.get("kept_months", {}).values()
        }
        return sorted(retained.union(self._whole_versions()))

    def notes(self) -> dict[str, object]:
        """The notes of the newest version; empty if nothing has been published."""
        return self._manifest()["notes"] if self.exists() else {}

    def table_names(self) -> list[str]:
        """Return the table names in the latest version."""
        return list(self._manifest()["tables"])

    def folders(self, name: str) -> list[str]:
        """Return a table's current data directories, for tools that read the files directly."""
        if not self.exists():
            return []
        return _resolve_table_paths(
            self.root, name, self._whole_versions(), self._table(name)
        )

    def read(
        self, name: str, after: str | None = None, months: Sequence[int] | None = None
    ) -> DataFrame:
        """Read a table's current rows, or only those written ``after`` one of the ``versions``.

        For tables partitioned by month, ``months`` selects the partitions to read, such as 202403.
        """
        df = _scan(
            self.spark, self.root, name, self._whole_versions(), self._table(name)
        )
        if months is not None:
            df = df.filter(col(_MONTH).isin(list(months)))
        return (df.filter(col("version") > after) if after else df).drop(
            "version", _MONTH
        )

    def read_document(self, file_name: str) -> str:
        """Read a document's text from the latest version."""
        version = self._newest_marker().partition(".")[0]
        return filesystem.read_text(
            self.spark, _document_path(self.root, file_name, version)
        )

    @contextmanager
    def _draft(self, kind: str) -> Iterator[PendingVersion]:
        number = (
            max(
                (int(marker.partition("-")[0]) for marker in self._markers()), default=0
            )
            + 1
        )
        version = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        pending = PendingVersion(self.spark, self.root, version)
        yield pending
        manifest = json.dumps({"tables": pending.tables, "notes": pending.notes})
        filesystem.write_text(
            self.spark, f"{self.root}/_versions/{version}.{kind}", manifest
        )

    def _table(self, name: str) -> dict:
        metadata = self._manifest()["tables"].get(name)
        if metadata is None:
            raise InputError(f"{self.root} has no table '{name}'.")
        if "keys" in metadata and len(self._whole_versions()) > 1:
            raise InputError(
                f"{self.root} holds unmerged changes in an older layout; rebuild it."
            )
        return metadata

    def _whole_versions(self) -> list[str]:
        """Return the latest full version and the versions appended to it."""
        active_versions: list[str] = []
        for marker in self._markers():
            version, _, kind = marker.partition(".")
            if kind == _FULL:
                active_versions.clear()
            active_versions.append(version)
        return active_versions

    def _month_folders(self, name: str) -> dict[str, str]:
        """Map each month partition to the version that stores it. Requires no appended versions."""
        (version,) = self._whole_versions()
        entries = filesystem.list_names(
            self.spark, _version_path(self.root, name, version)
        )
        partitions = {
            entry: version for entry in entries if entry.startswith(f"{_MONTH}=")
        }
        return self._table(name).get("kept_months", {}) | partitions

    def _markers(self) -> list[str]:
        names = filesystem.list_names(self.spark, f"{self.root}/_versions")
        return [name for name in names if name.partition(".")[2] in (_FULL, _ADDED)]

    def _newest_marker(self) -> str:
        markers = self._markers()
        if not markers:
            raise InputError(f"Nothing has been published at {self.root}.")
        return markers[-1]

    def _manifest(self) -> dict:
        path = f"{self.root}/_versions/{self._newest_marker()}"
        return json.loads(filesystem.read_text(self.spark, path))


def open_output(spark: SparkSession, output_dir: str | None) -> Output:
    """Open the output at ``output_dir``, defaulting to a new one scoped to the application."""
    return Output(spark, output_dir or create_scratch_dir(spark, "output"))
