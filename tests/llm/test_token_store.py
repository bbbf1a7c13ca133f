"""Tests for token store round trips and its minimal perfect hash index."""

import copy

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from quintal.errors import InputError
from quintal.llm import perfect_hash, queries
from quintal.llm.arrays import to_list_array
from quintal.llm.fragments import FragmentEncoder, resolve_tokenizer_path
from quintal.llm.token_store import TokenStore, write_store
from quintal.session import clone_session
from tests.llm.awkward_text import EDGE_CASE_TEXTS
from tests.llm.corpora import documents, normalize_rows, make_edge_case_rows, prose


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_LEVEL_VOCABULARY))


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_maps_keys_to_contiguous_indices(count):
    keys = np.arange(count) * 2**40 - 7
    levels, words = perfect_hash.build(keys)
    assert sorted(perfect_hash.numbers(keys, levels, words.take)) == list(range(count))
    assert words.nbytes <= count + 64


def test_fragment_encoding_matches_full_text_encoding(tokenizer):
    encoder = FragmentEncoder(
        lambda: copy.deepcopy(tokenizer), may_cut=True, adds_space=False
    )

    @given(EDGE_CASE_TEXTS)
    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    def check_parity(texts):
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert to_list_array(*encoder.encode(pa.array(texts))).to_pylist() == expected

    check_parity()


def test_shards_store_all_ids_in_order_and_support_key_lookup(
    spark, tokenizer, tmp_path
):
    spark = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rows = [(n * 3, prose(n, n % 30)) for n in range(300)] + make_edge_case_rows()
    expected = {
        key: [*tokenizer.encode(text).ids, 0]
        for key, text in sorted(normalize_rows(rows))
    }
    store_dir = tmp_path / "a store"
    docs_df = documents(spark, [*rows, (3, "zzz, a later text")])
    write_store(docs_df, tokenizer, str(store_dir), keys_per_index=20)
    (store_dir / "shard-000000-of-a-lost-task.ids").write_bytes(b"\xff" * 10)

    store = TokenStore.open(str(store_dir))
    assert len(store.shards) > 1 and len(store.indexes) > len(store.shards)
    shard_bytes = b"".join(
        (store_dir / shard["file"]).read_bytes() for shard in store.shards.values()
    )
    all_ids = np.frombuffer(shard_bytes, store.id_type).tolist()
    assert all_ids == [token_id for ids in expected.values() for token_id in ids]
    assert all(store.get(key).tolist() == ids for key, ids in expected.items())
    assert all(store.get(key) is None for key in range(1, 900, 3))

    fetched = store.fetch(documents(spark, [*rows, (1, "absent")])).collect()
    assert sorted(row.doc_id for row in fetched) == list(expected)
    for row in fetched:
        assert np.frombuffer(row.ids, "<u4").tolist() == expected[row.doc_id]
        assert all_ids[row.start : row.start + row.n_tokens] == expected[row.doc_id]
    with pytest.raises(InputError):
        write_store(docs_df, tokenizer, str(store_dir))


def test_empty_store_returns_no_results(spark, tokenizer, tmp_path):
    store = write_store(documents(spark, []), tokenizer, str(tmp_path))
    assert store.get(1) is None
    assert store.fetch(documents(spark, [(1, "")])).collect() == []
