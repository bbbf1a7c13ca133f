"""Token ids stored as raw binary shards, with constant-time lookup by document key.

A store is a folder containing three types of file:

- ``shard-*.ids``: raw little-endian ids, 16 bits wide if the vocabulary allows. Documents are
  sorted by ascending doc_id, both within and across shards.
- ``index-*.mph``: a minimal perfect hash of the keys that hash to this file, followed by one entry
  per key with its fingerprint, shard, offset and length.
- ``manifest.json``: lists the other files and is written last. Each task attempt writes to a unique
  file name, so leftover files from failed or duplicate attempts are never read.

Edge cases: documents are read as described in ``quintal.llm.documents``, but are deduplicated by
key, keeping the text that sorts first. A null or empty text is stored as just the end id, and long
texts are stored in full. An empty table produces an empty store. Null and missing keys return no
result.
"""

import functools
import itertools
import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count
from tokenizers import Tokenizer, pre_tokenizers

from quintal import filesystem
from quintal.errors import InputError
from quintal.llm import perfect_hash
from quintal.llm.arrays import to_binary_array, lengths_to_offsets, mix64
from quintal.llm.documents import texts
from quintal.llm.fragments import FragmentEncoder
from quintal.llm.workers import prepare_session, slice_batches, slice_text_batches
from quintal.scratch import materialize

KEYS_PER_INDEX = 1 << 20
# The fingerprint is a bijective hash of the key, so lookups have no false positives.
ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens int"
_MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. Uses Arrow file systems, so it works with or without Spark.

    ``shards`` holds each shard's file and global token offset (``start``); ``indexes`` holds each
    index's file and ``levels``. Both are keyed by shard or index number, as a string.
    """

    folder: str
    id_type: str
    index_count: int
    shards: dict[str, dict]
    indexes: dict[str, dict]

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the store in ``folder``, given as an absolute path or a URI."""
        with _open_reader(folder, _MANIFEST_FILE) as manifest:
            return cls(**{**json.loads(manifest.read()), "folder": folder})

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's ids or None, using a few small reads regardless of store size."""
        key = np.array([doc_id], np.int64)
        location = self._locate(key, int(_hash_to_index(key, self.index_count)[0]))
        return self._read(location) if len(location) else None

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return doc_id, start, n_tokens and ids for each distinct key found in the store.

        ``start`` is the total token count of all preceding documents. ``ids`` are little-endian
        unsigned 32-bit integers, regardless of their stored width.
        """
        prepare_session(keys.sparkSession)
        broadcast_store = keys.sparkSession.sparkContext.broadcast(self)

        def locate_keys(group_key: tuple, rows: pa.Table) -> pa.Table:
            return pa.table(
                broadcast_store.value._locate(
                    rows["doc_id"].to_numpy(), group_key[0].as_py()
                )
            )

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in slice_batches(
                batches, lambda batch: batch["n_tokens"].to_numpy()
            ):
                shard_starts = [
                    broadcast_store.value.shards[str(n)]["start"]
                    for n in rows["shard"].to_pylist()
                ]
                id_bytes = (
                    broadcast_store.value._read(rows).astype("<u4").view(np.uint8)
                )
                ids = to_binary_array(
                    id_bytes, lengths_to_offsets(rows["n_tokens"].to_numpy()) * 4
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "start": rows["offset"].to_numpy() + shard_starts,
                        "n_tokens": rows["n_tokens"].cast(pa.int64()),
                        "ids": ids.cast(pa.binary()),
                    }
                )

        distinct_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        locations = _group_by_index(distinct_keys, self.index_count).applyInArrow(
            locate_keys, _LOCATION_SCHEMA
        )
        # These rows are small but trigger heavy I/O, so their partitions must not be coalesced.
        n_partitions = max(len(self.shards), 1)
        sorted_locations = locations.repartitionByRange(
            n_partitions, "doc_id"
        ).sortWithinPartitions("doc_id")
        return sorted_locations.mapInArrow(
            read_tokens, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _locate(self, keys: np.ndarray, index_number: int) -> pa.RecordBatch:
        if index := self.indexes.get(str(index_number)):
            with _open_reader(self.folder, index["file"]) as file:
                read_words = functools.partial(
                    _read_records, file, 0, perfect_hash.WORD_DTYPE
                )
                slots = perfect_hash.numbers(keys, index["levels"], read_words)
                entries_offset = sum(index["levels"]) * perfect_hash.WORD_DTYPE.itemsize
                entries = _read_records(
                    file, entries_offset, ENTRY_DTYPE, slots[slots >= 0]
                )
            keys = keys[slots >= 0]
        else:
            keys, entries = keys[:0], np.empty(0, ENTRY_DTYPE)
        is_match = entries["fingerprint"] == mix64(keys)
        locations = {
            name: entries[name][is_match] for name in ("shard", "offset", "n_tokens")
        }
        return pa.record_batch({"doc_id": keys[is_match], **locations})

    def _read(self, locations: pa.RecordBatch) -> np.ndarray:
        id_size = np.dtype(self.id_type).itemsize
        chunks = []
        for shard, rows in itertools.groupby(
            locations.to_pylist(), lambda row: row["shard"]
        ):
            with _open_reader(self.folder, self.shards[str(shard)]["file"]) as file:
                for row in rows:
                    chunks.append(
                        file.read_at(row["n_tokens"] * id_size, row["offset"] * id_size)
                    )
        return np.frombuffer(b"".join(chunks), self.id_type)


def write_store(
    documents: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    end_id: int = 0,
    keys_per_index: int = KEYS_PER_INDEX,
) -> TokenStore:
    """Tokenize each document, append ``end_id`` and write a store. Fails if one already exists."""
    spark = documents.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.exists(spark, f"{folder}/{_MANIFEST_FILE}"):
        raise InputError(f"There is a token store at {folder} already.")
    prepare_session(spark)
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    locations = materialize(
        _write_shards(documents, tokenizer, folder, end_id, id_type)
    )

    shard_totals = locations.groupBy("shard", "file").agg(F.sum("n_tokens"), count("*"))
    shards, start, total_keys = {}, 0, 0
    for shard, file, n_tokens, n_keys in sorted(shard_totals.collect()):
        shards[str(shard)] = {"file": file, "start": start}
        start = start + n_tokens
        total_keys = total_keys + n_keys
    index_count = max(-(-total_keys // keys_per_index), len(shards), 1)
    indexes = {
        str(index_number): {"file": file, "levels": levels}
        for index_number, file, levels in _write_indexes(
            locations, folder, index_count
        ).collect()
    }
    store = TokenStore(folder, id_type, index_count, shards, indexes)
    filesystem.write_text(
        spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(asdict(store))
    )
    return store


def _write_shards(
    documents: DataFrame, tokenizer: Tokenizer, folder: str, end_id: int, id_type: str
) -> DataFrame:
    """Write one shard per doc_id range partition and return each document's location."""
    tokenizer_factory = functools.partial(_deserialize_tokenizer, tokenizer.to_str())
    encoder = FragmentEncoder(
        tokenizer_factory, may_cut=_is_plain_byte_level(tokenizer), adds_space=False
    )
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        file_name = _unique_file_name("shard", shard, "ids")
        with _open_writer(folder, file_name) as file:
            for rows in slice_text_batches(batches):
                ids, offsets = broadcast_encoder.value.encode(rows["text"])
                file.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
                offsets = tokens_written + offsets + np.arange(len(offsets))
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "shard": np.full(len(rows), shard, np.int32),
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets).astype(np.int32),
                        "file": pa.repeat(file_name, len(rows)),
                    }
                )

    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return (
        texts(documents)
        .repartitionByRange("doc_id")
        .withColumn("among_texts", row_number)
        .filter(col("among_texts") == 1)
        .sortWithinPartitions("doc_id")
        .mapInArrow(write_shard, f"{_LOCATION_SCHEMA}, file string")
    )


def _write_indexes(locations: DataFrame, folder: str, index_count: int) -> DataFrame:
    def write_index(group_key: tuple, rows: pa.Table) -> pa.Table:
        keys = rows["doc_id"].to_numpy()
        levels, words = perfect_hash.build(keys)
        slots = perfect_hash.numbers(keys, levels, words.take)
        entries = np.empty(len(keys), ENTRY_DTYPE)
        entries["fingerprint"][slots] = mix64(keys)
        for column in ("shard", "offset", "n_tokens"):
            entries[column][slots] = rows[column].to_numpy()
        file_name = _unique_file_name("index", group_key[0].as_py(), "mph")
        with _open_writer(folder, file_name) as file:
            file.write(words.tobytes() + entries.tobytes())
        return pa.table(
            {"number": [group_key[0].as_py()], "file": [file_name], "levels": [levels]}
        )

    schema = "number long, file string, levels array<long>"
    return _group_by_index(locations.drop("file"), index_count).applyInArrow(
        write_index, schema
    )


def _deserialize_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits text using only the standard byte-level regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not (tokenizer.normalizer or tokenizer.truncation or tokenizer.padding)
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


def _group_by_index(df: DataFrame, index_count: int) -> GroupedData:
    @arrow_udf("long")
    def assign_index(doc_ids: pa.Array) -> pa.Array:
        return pa.array(_hash_to_index(doc_ids.to_numpy(), index_count))

    return df.withColumn("index_number", assign_index("doc_id")).groupBy("index_number")


def _hash_to_index(keys: np.ndarray, index_count: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(index_count)).astype(np.int64)


def _read_records(
    file: pa.NativeFile, origin: int, kind: np.dtype, numbers: np.ndarray
) -> np.ndarray:
    """Fetch records by index from the array at byte offset ``origin``, in a single range read."""
    if not len(numbers):
        return np.empty(0, kind)
    low, high = int(numbers.min()), int(numbers.max())
    buffer = file.read_at(
        (high - low + 1) * kind.itemsize, origin + low * kind.itemsize
    )
    return np.frombuffer(buffer, kind)[numbers - low]


def _unique_file_name(kind: str, number: int, extension: str) -> str:
    return f"{kind}-{number:06d}-{uuid.uuid4().hex[:12]}.{extension}"


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the file system and path, percent-encoding Spark's raw URIs as Arrow requires."""
    return FileSystem.from_uri(
        folder if folder.startswith("/") else quote(folder, safe="/:@")
    )


def _open_reader(folder: str, file_name: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(folder)
    return fs.open_input_file(f"{path}/{file_name}")


def _open_writer(folder: str, file_name: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    return fs.open_output_stream(f"{path}/{file_name}")
