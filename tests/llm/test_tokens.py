"""Tests that encoding matches the tokenizers library and token IDs round-trip through files and packed sequences."""

import random
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tests import support
from tests.llm.support import EDGE_CASE_ROWS, documents, prose, unpack_ids
from trialweave.llm import packing, tokenizing
from trialweave.llm.token_files import read_token_files, write_token_files
from trialweave.llm.tokenizing import Encoder, resolve_tokenizer_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
CHARACTERS = [
    *" \n\t\r\x85\xa0\x00'.1<éΣİ日😀",
    *map(chr, (0x301, 0x2003, 0x3000, 0xFFFF)),
]
FRAGMENTS = [*CHARACTERS, "  ", "\n\n", "the", "'s", "<|endoftext|>"]


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), end_id=2
    )


def expected_ids(name, text):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, 2]


def encode_each(text_encoder, texts):
    ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=8,
    )
)
@example(["the\n\n", "next"])
def test_per_word_encoding_matches_library(name, texts):
    assert encode_each(encoder(name), texts) == [
        expected_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_splitting_before_punctuation_preserves_token_ids(name):
    rng = random.Random(5)
    fragments = [
        *FRAGMENTS,
        *string.punctuation,
        *["it", "S", "ll"] * 8,
        "'re",
        "\N{COMBINING LONG SOLIDUS OVERLAY}",
    ]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(10_000)]
    assert encode_each(encoder(name), texts) == [
        expected_ids(name, text) for text in texts
    ]


def test_whitespace_pre_tokenizer_keeps_punctuation_attached():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    text = "one, two. it's three!"
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert encode_each(Encoder(tokenizer.to_str(), 2), [text]) == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
    ]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_WORDS", 10)
    for seed in (1, 2, 1):
        assert encode_each(encoder(BYTE_BPE), [prose(seed, 50)]) == [
            expected_ids(BYTE_BPE, prose(seed, 50))
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    tokenizer.normalizer = normalizers.Prepend("^")
    assert encode_each(Encoder(tokenizer.to_str(), 2), ["one two"]) == [
        [*tokenizer.encode("one two").ids, 2]
    ]


def test_token_files_round_trip_documents_in_order(spark, tmp_path):
    records = [
        *((n * 7 % 61 - 5, prose(n, n * 3)) for n in range(61)),
        (99, prose(0, 40_000)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, records)
    output_dir = tmp_path / "my tokens"
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = write_token_files(
            docs_df,
            str(output_dir),
            resolve_tokenizer_path(BYTE_BPE),
            2,
            shard_tokens=2000,
        )
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = Counter(
        (doc_id, *expected_ids(BYTE_BPE, text)) for doc_id, text in records
    )
    assert (
        Counter((row.doc_id, *unpack_ids(row.token_ids)) for row in stored_rows)
        == expected
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )

    shards = manifest_df.orderBy("base").collect()
    assert (
        len({shard.partition for shard in shards}) > 4
        and max(shard.shard for shard in shards) > 0
    )
    all_tokens = np.concatenate(
        [np.memmap(output_dir / f"{shard.name}.tokens", "<u2", "r") for shard in shards]
    )
    assert all_tokens.tolist() == [
        token for row in stored_rows for token in unpack_ids(row.token_ids)
    ]
    assert not list(output_dir.glob(".*.partial"))


def test_duplicate_rows_are_distributed_across_write_tasks(spark, tmp_path):
    docs_df = documents(
        spark, [(None, "again")] * 3000 + [(1, "once")], n_partitions=16
    )
    output_dir = f"{tmp_path}/ids"
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = write_token_files(
            docs_df, output_dir, resolve_tokenizer_path(BYTE_BPE), 2
        )
    assert max(shard.n_docs for shard in manifest_df.collect()) < 1000
    n_tokens = len(expected_ids(BYTE_BPE, "again"))
    stored_rows = (
        read_token_files(spark, output_dir)
        .orderBy("start")
        .select("doc_id", "start")
        .collect()
    )
    assert stored_rows == [
        *((None, n_tokens * index) for index in range(3000)),
        (1, n_tokens * 3000),
    ]


def test_large_token_ids_use_wider_dtype(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, None)]),
        str(tmp_path / "wide"),
        resolve_tokenizer_path(BYTE_BPE),
        70_000,
    )
    assert unpack_ids(
        read_token_files(spark, str(tmp_path / "wide")).first().token_ids
    ) == [70_000]


def test_write_accepts_empty_corpus_and_rejects_existing_directory(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "none"),
        resolve_tokenizer_path(BYTE_BPE),
        2,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def reference_balance(lengths, capacity, cost_fn):
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    pending = [(-length, source, 0) for source, length in enumerate(lengths)]

    def get_free_space(pieces):
        return capacity - sum(length for *_, length in pieces)

    while pending:
        pending.sort()
        neg_length, source, start = pending.pop(0)
        candidates = [
            pieces for pieces in sequences if get_free_space(pieces) >= -neg_length
        ] or [max(sequences, key=get_free_space)]
        target = min(
            candidates, key=lambda pieces: sum(cost_fn(length) for *_, length in pieces)
        )
        n_packed = min(-neg_length, get_free_space(target))
        target.append((source, start, n_packed))
        pending += [(neg_length + n_packed, source, start + n_packed)] * (
            n_packed < -neg_length
        )
    return sequences


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_balanced_packing_matches_linear_scan_reference(lengths):
    assert packing.pack_balanced_bins(
        lengths, 16, lambda n: n + n * n
    ) == reference_balance(lengths, 16, lambda n: n + n * n)


def test_packing_prefers_lowest_cost_over_most_free_space():
    sequences = packing.pack_balanced_bins([10, 6, 6, 2], 16, lambda n: n * n)
    assert [[piece.length for piece in pieces] for pieces in sequences] == [
        [10],
        [6, 6, 2],
    ]


def test_packs_each_token_exactly_once_with_low_padding(spark):
    records = [
        (doc_id, prose(doc_id, random.Random(doc_id).randint(0, 60)))
        for doc_id in range(600)
    ]
    records += [(-1, prose(0, 20_000)), (-2, None)]
    options = {
        "tokenizer_path": resolve_tokenizer_path(WORD_BPE),
        "end_id": 2,
        "sequence_tokens": 256,
        "pool_bytes": 60_000,
    }
    packed_df = packing.pack_sequences(documents(spark, records), **options)
    reconstructed = defaultdict(list)
    for piece in (
        packing.explode_sequence_pieces(packed_df).orderBy("doc_id", "start").collect()
    ):
        assert piece.start == len(reconstructed[piece.doc_id, piece.doc_tokens])
        reconstructed[piece.doc_id, piece.doc_tokens] += unpack_ids(piece.token_ids)
    assert reconstructed == {
        (doc_id, len(ids := expected_ids(WORD_BPE, text))): ids
        for doc_id, text in records
    }

    sequences = packed_df.collect()
    for sequence in sequences:
        offsets = list(
            accumulate((piece.length for piece in sequence.pieces), initial=0)
        )
        assert [
            *(piece.offset for piece in sequence.pieces),
            sequence.n_tokens,
        ] == offsets
        assert unpack_ids(sequence.input_ids)[sequence.n_tokens :] == [2] * (
            256 - sequence.n_tokens
        )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens for sequence in sequences) > 0.98 * 256 * len(
        sequences
    )
    assert support.rows(packed_df) == support.rows(
        packing.pack_sequences(documents(spark, records[::-1], 1), **options)
    )


@pytest.mark.parametrize("records", [EDGE_CASE_ROWS, []])
def test_packs_all_edge_case_rows(spark, records):
    pieces_df = packing.explode_sequence_pieces(
        packing.pack_sequences(
            documents(spark, records), resolve_tokenizer_path(WORD_BPE), 2
        )
    )
    expected = Counter(
        (doc_id, *expected_ids(WORD_BPE, text)) for doc_id, text in records
    )
    assert (
        Counter(
            (piece.doc_id, *unpack_ids(piece.token_ids))
            for piece in pieces_df.collect()
        )
        == expected
    )


def test_duplicate_rows_are_distributed_across_pools(spark):
    docs_df = documents(spark, [(None, prose("repeated", 40))] * 3000)
    packed_df = packing.pack_sequences(
        docs_df, resolve_tokenizer_path(WORD_BPE), 2, pool_bytes=30_000
    )
    pieces = packing.explode_sequence_pieces(packed_df).drop("token_ids").collect()
    pool_tokens = Counter()
    for piece in pieces:
        pool_tokens[piece.sequence_id >> 32] += piece.length
    assert pool_tokens.total() == 3000 * pieces[0].doc_tokens
    assert len(pool_tokens) > 25 and max(
        pool_tokens.values()
    ) < 2 * pool_tokens.total() / len(pool_tokens)
