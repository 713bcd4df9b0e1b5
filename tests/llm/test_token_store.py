from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.sample_tables import make_dataframe
from tillgrid.llm import encoding
from tillgrid.llm.encoding import TokenizerConfig, resolve_tokenizer_path
from tillgrid.llm.perfect_hash import PerfectHash
from tillgrid.llm.token_store import TokenStore, write_token_store

ROWS = [
    *make_edge_case_rows(),
    *((i * 7919 % 200, generate_text(i, i % 20)) for i in range(200)),
]


@pytest.fixture(scope="module")
def by_word():
    return TokenizerConfig.from_file(
        resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, by_word=True
    )


@pytest.fixture(scope="module")
def tokenizer(by_word):
    return Tokenizer.from_str(by_word.tokenizer_json)


@pytest.fixture(scope="module")
def expected(tokenizer):
    """Return the expected token IDs for each (doc_id, copy) key, in storage order."""
    copy_counts, ids_by_key = Counter(), {}
    sorted_rows = sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    for doc_id, text in sorted_rows:
        ids_by_key[doc_id, copy_counts[doc_id]] = tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids + [1]
        copy_counts[doc_id] += 1
    return ids_by_key


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, by_word):
    path = f"file:{tmp_path_factory.mktemp('stores')}/with space"
    write_token_store(documents(spark, ROWS), path, by_word, shards=4, keys_per_part=40)
    return TokenStore.open(path)


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(0).integers(0, 2**64, (count, 2), np.uint64)
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) <= 3.5 * count + 192


@settings(max_examples=60, deadline=None, derandomize=True)
@example(EDGE_CASE_TEXTS[1:])
@given(st.lists(st.text() | st.text("aΣé'st1. \n\x0b\x85́ "), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(by_word, tokenizer, texts):
    ids, lengths = by_word.encode(pa.array(texts))
    expected_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected_ids


def test_encoding_is_unchanged_after_cache_eviction(by_word, monkeypatch):
    texts = pa.array([generate_text(1, 50), generate_text(2, 50)])
    expected_ids = by_word.encode(texts)[0].tolist()
    monkeypatch.setattr(encoding, "_MEMO_BYTES", 0)
    assert by_word.encode(texts)[0].tolist() == expected_ids


def test_shards_contain_only_token_ids_in_key_order(store, expected):
    files = [
        f"{store.path.removeprefix('file:')}/tokens/{shard}.bin" for shard in range(4)
    ]
    stored_ids = np.concatenate([np.fromfile(file, "<u2") for file in files])
    assert stored_ids.tolist() == [token for ids in expected.values() for token in ids]


def test_retrieves_every_document_by_key(spark, store, expected):
    assert {key: store.get(*key).tolist() for key in expected} == expected
    offsets = np.cumsum([0, *map(len, expected.values())]).tolist()
    rows = [
        (*key, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (key, ids), offset in zip(expected.items(), offsets)
    ]
    assert normalize_rows(store.fetch(store.keys(spark), "<u4")) == normalize_rows(rows)


def test_fingerprint_check_rejects_unknown_keys(spark, store):
    with pytest.raises(KeyError):
        store.get(5, copy=1)
    keys = make_dataframe(
        spark,
        "doc_id bigint, copy bigint",
        [(doc_id, 0) for doc_id in [5, 5, *range(300, 2000)]],
    )
    assert [row.doc_id for row in store.fetch(keys).collect()] == [5, 5]


def test_existing_store_is_not_overwritten(spark, store, by_word, expected):
    with pytest.raises(AnalysisException):
        write_token_store(documents(spark, [(5, "other")]), store.path, by_word)
    assert store.get(5).tolist() == expected[5, 0]


def test_round_trip_with_byte_level_tokenizer_and_32_bit_ids(spark, tmp_path):
    byte_level_config = TokenizerConfig.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json"), end_id=70_000
    )
    rows = list(enumerate(EDGE_CASE_TEXTS[1:]))
    uint32_store = write_token_store(
        documents(spark, rows), str(tmp_path), byte_level_config, shards=20
    )
    decode = Tokenizer.from_str(byte_level_config.tokenizer_json).decode
    for doc_id, text in rows:
        *ids, end_id = uint32_store.get(doc_id).tolist()
        assert (decode(ids, skip_special_tokens=False), end_id) == (text, 70_000)


def test_empty_input_writes_empty_store(spark, tmp_path, by_word):
    empty_store = write_token_store(documents(spark, []), str(tmp_path), by_word)
    assert empty_store.fetch(empty_store.keys(spark)).count() == 0
    with pytest.raises(KeyError):
        empty_store.get(1)
