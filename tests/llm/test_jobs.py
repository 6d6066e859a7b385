"""Tests that job outputs match pure-Python reference implementations on a generated corpus."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from trialweave.llm import queries
from trialweave.llm.tokenizing import resolve_tokenizer_path


class Corpus:
    """Wrapper around a data directory that exposes sorted ``(doc_id, text)`` pairs as ``texts``."""

    def __init__(self, spark, folder):
        self._spark, self._folder = spark, str(folder)
        self.texts = sorted(
            (row["doc_id"], row["text"] or "") for row in self.table("documents")
        )

    def table(self, name):
        return pq.read_table(f"{self._folder}/{name}.parquet").to_pylist()

    def run(self, job):
        return sorted(job(self._spark, self._folder).collect())

    def token_ids(self, tokenizer_name, eos_id):
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
        encodings = tokenizer.encode_batch(
            [text for _, text in self.texts], add_special_tokens=False
        )
        return {
            doc_id: [*encoding.ids, eos_id]
            for (doc_id, _), encoding in zip(self.texts, encodings)
        }


@pytest.fixture(scope="module")
def corpus(spark, sample_data):
    return Corpus(spark, sample_data / "sf0.01")


def crc(token_ids):
    return zlib.crc32(b"".join(token.to_bytes(4, "little") for token in token_ids))


def test_quality_filter_keeps_good_docs_that_pass_base_rules(corpus):
    quality = {row["doc_id"]: row["quality"] for row in corpus.table("labels")}
    results = corpus.run(queries.judge_documents)
    assert [row[:2] for row in results] == [
        (doc_id, len(text.encode().split())) for doc_id, text in corpus.texts
    ]
    labelled = [row for row in results if quality.get(row.doc_id) is not None]
    assert all(
        row.kept == (quality[row.doc_id] == 1 and not row.base_failed)
        for row in labelled
    )


def test_similarity_join_matches_all_pairs_comparison(corpus):
    def build_shingles(words):
        return (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingles = {
        doc_id: build_shingles(text.encode().split()) for doc_id, text in corpus.texts
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 5 * n >= 4 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    results = {row.doc_id: row for row in corpus.run(queries.group_similar_documents)}
    assert Counter({doc_id: row.n_links for doc_id, row in results.items()}) == Counter(
        sum(edges, ())
    )
    assert results.keys() == shingles.keys() and all(
        results[a].class_id == results[b].class_id for a, b in edges
    )


def test_exported_token_ids_match_tokenizer(corpus):
    ids_by_doc = corpus.token_ids("byte_bpe_50k.json", 0)
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), crc(ids))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert corpus.run(queries.export_token_ids) == expected


def test_language_prediction_holds_out_a_quarter_and_marks_non_alphabetic_texts_undetermined(
    corpus,
):
    for row, (doc_id, text) in zip(
        corpus.run(queries.predict_languages), corpus.texts, strict=True
    ):
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, text))
        ) and 0 <= row.score <= 1


def test_packing_covers_each_token_once_with_little_padding(corpus):
    ids_by_doc = corpus.token_ids("word_bpe_49k.json", 2)
    n_packed = defaultdict(int)
    sequences = defaultdict(list)
    for piece in corpus.run(queries.pack_documents):
        ids = ids_by_doc[piece.doc_id]
        assert piece[1:5] == (
            n_packed[piece.doc_id],
            piece.length,
            crc(ids[piece.start :][: piece.length]),
            len(ids),
        )
        n_packed[piece.doc_id] += piece.length
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert n_packed == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    for offsets, lengths in (zip(*sorted(pieces)) for pieces in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 4096
    assert sum(n_packed.values()) > 0.99 * 4096 * len(sequences)


def test_secret_scan_matches_base_patterns(corpus):
    patterns = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    for row, (_, text) in zip(
        corpus.run(queries.scan_for_secrets), corpus.texts, strict=True
    ):
        matches = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            ]
            for kind, pattern, group, min_length in patterns
        ]
        spans = [
            "{}:{}:{}".format(*span)
            for span in sorted(sum(matches, []), key=lambda span: span[1])
        ]
        assert row[1:5] == (
            *map(len, matches),
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row.spans.split(","))
