"""Tests that the vectorized helpers match plain Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_words
from trialweave.llm.batches import bounded_slices, rebatch_by_group
from trialweave.llm.words import WordBatch, replace_spans, sliding_reduce

hypothesis_settings = settings(database=None, deadline=None)


@hypothesis_settings
@given(
    st.lists(
        st.none() | st.text("ab é😀\n\t\x00\x85", max_size=12), min_size=1, max_size=6
    )
)
def test_words_and_spans_match_regex_reference(texts):
    words = WordBatch(pa.array(["skipped", *texts], pa.string())[1:])
    indices = np.arange(len(words))
    actual = [
        [text[start:end] for start, end in spans]
        for text, spans in zip(texts, words.spans(indices, indices))
    ]
    assert actual == [split_words(text) for text in texts]
    assert words.spaced()[0].decode() == " " + "".join(
        f"{word} " for doc_words in actual for word in doc_words
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, window_size):
    expected = [
        min(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    assert (
        sliding_reduce(np.minimum, np.array(values, int), window_size).tolist()
        == expected
    )


def test_bounded_slices_isolates_oversized_item():
    assert list(bounded_slices(np.array([2, 3, 9, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_no_group_spans_two_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([], [1, 1], [1, 2], [2], [3, 4])
    ]
    groups = [
        batch["key"][rows].to_pylist()
        for batch, slices in rebatch_by_group(batches, ["key"])
        for rows in slices
    ]
    assert groups == [[1, 1, 1], [2, 2], [3], [4]]


def test_overlapping_spans_are_replaced_with_single_marker():
    assert replace_spans(
        pa.array(["0123456789", "same"]), [[(7, 9), (1, 5), (2, 4)], []], "#"
    ) == ["0#56#9", None]
