"""Find all runs in a sequence using string synchronising sets (Kempa and Kociumaka, 2019).

A run is a maximal periodic substring spanning at least two periods. At each scale ``tau`` = 2, 4, 8, ... about one in
``tau`` positions is selected, based on the hashes of the windows that follow it. Selection is consistent across equal
contexts, so a run with a period from ``3 * tau`` to ``6 * tau`` contains two selected positions with equal contexts
one period apart. Each such pair gives a candidate period and is extended in both directions.

Highly periodic regions contain no selectable positions. Their short periods are detected before the scale that must
exclude them, and their boundaries are used in place of selected positions. Hashes only generate candidates: windows
are compared by exact labels, so hash collisions cannot affect the result.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trialweave.llm.batches import factorize, concat_ranges, run_starts
from trialweave.llm.words import chain_hashes, sliding_reduce

# Smallest candidate period at the first scale. Shorter periods are found by comparing symbols directly.
_FIRST_PROPOSED_PERIOD = 6

# Sentinel label for windows that occur only once. It never matches any label, including itself.
_UNIQUE = 0

_NEVER_SELECTED = np.iinfo(np.uint32).max


class Runs(NamedTuple):
    """Parallel arrays of run start positions, end positions (exclusive) and periods."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of symbols in each run."""
        return self.ends - self.starts

    def take(self, indexer: np.ndarray) -> "Runs":
        """Select runs by boolean mask or index array."""
        return Runs(*(column[indexer] for column in self))


class WindowLabels:
    """Per-level labels for the window of ``2 ** level`` symbols at each position, including one past the end.

    Two windows share a nonzero label if and only if they are equal. A window only needs a label if both of its halves
    are repeated, and construction stops after the last level with a repeated window. Typical prose therefore needs
    only a few levels, each cheap to build.
    """

    def __init__(self, symbols: np.ndarray):
        self.n_symbols, self.levels = len(symbols), []
        positions, keys = np.arange(len(symbols)), symbols
        while len(positions):
            codes, _ = factorize(pa.array(keys))
            is_repeated = np.bincount(codes)[codes] > 1
            if not is_repeated.any():
                break
            labels = np.zeros(len(symbols) + 1, np.int32)
            window_size = 2 ** len(self.levels)
            positions = positions[is_repeated]
            labels[positions] = codes[is_repeated] + 1
            self.levels.append(labels)
            positions = positions[labels[positions + window_size] != _UNIQUE]
            keys = (
                labels[positions].astype(np.int64) << 32
                | labels[positions + window_size]
            )

    def equal(self, level: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Test whether the windows at each pair of distinct positions are equal. ``left`` positions may be negative."""
        labels = self.levels[level]
        left_labels = labels.take(left, mode="clip")
        return (left_labels == labels[right]) & (left_labels != _UNIQUE) & (left >= 0)

    def extend(self, positions: np.ndarray, periods: np.ndarray) -> Runs:
        """Extend each position in both directions while its period holds, keeping spans of at least two periods."""
        starts, ends = positions.copy(), positions.copy()
        for level in reversed(range(len(self.levels))):
            window_size = 2**level
            starts -= window_size * self.equal(
                level,
                starts - window_size,
                np.maximum(starts - window_size + periods, 0),
            )
            ends += window_size * self.equal(level, ends, ends + periods)
        return Runs(starts, ends + periods, periods).take(ends - starts >= periods)


def find_runs(symbols: np.ndarray) -> Runs:
    """Return every run in an integer sequence with its smallest period, sorted by start and then by period."""
    labels = WindowLabels(symbols)
    runs = _dedupe_by_smallest_period(
        *(
            _find_runs_with_period(symbols, period)
            for period in range(1, _FIRST_PROPOSED_PERIOD)
        )
    )
    for level in range(1, len(labels.levels) - 1):
        tau = 2**level
        periodic_runs = runs.take((3 * runs.periods <= tau) & (runs.lengths >= tau))
        sync_positions = build_synchronising_set(labels, level, periodic_runs)
        candidates = [
            *_find_matching_contexts(labels, level, sync_positions),
            _find_periodic_region_boundaries(labels, level, periodic_runs),
        ]
        runs = _dedupe_by_smallest_period(
            runs, labels.extend(*map(np.concatenate, zip(*candidates)))
        )
    return runs.take(np.lexsort((runs.periods, runs.starts)))


def build_synchronising_set(
    labels: WindowLabels, level: int, periodic_runs: Runs
) -> np.ndarray:
    """Return the synchronising positions at scale ``tau = 2 ** level`` whose ``2 * tau``-symbol context is repeated.

    A position is selected if the first or last ``tau``-symbol window in its context has the minimum hash. Windows
    inside highly periodic regions (``periodic_runs``) are excluded because they would all tie.
    """
    tau = 2**level
    hashes = (
        chain_hashes(labels.levels[level].astype(np.uint64), np.uint64(level))
        >> np.uint64(33)
    ).astype(np.uint32)
    hashes[concat_ranges(periodic_runs.starts, periodic_runs.lengths - tau + 1)] = (
        _NEVER_SELECTED
    )
    positions = np.flatnonzero(labels.levels[level + 1])
    min_hashes = sliding_reduce(np.minimum, hashes, tau + 1)[positions]
    return positions[
        (min_hashes != _NEVER_SELECTED)
        & ((hashes[positions] == min_hashes) | (hashes[positions + tau] == min_hashes))
    ]


def _find_matching_contexts(
    labels: WindowLabels, level: int, sync_positions: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate (positions, periods) from ``sync_positions`` with equal contexts ``3 * tau`` to ``6 * tau`` apart.

    Equal contexts that are not highly periodic are more than ``tau / 3`` apart, so the loop ends within 18 iterations.
    """
    tau, contexts = 2**level, labels.levels[level + 1]
    sorted_positions = sync_positions[
        np.argsort(contexts[sync_positions], kind="stable")
    ]
    for lag in count(1):
        left = sorted_positions[:-lag]
        right = sorted_positions[lag:]
        is_nearby_match = (contexts[left] == contexts[right]) & (right - left < 6 * tau)
        if not is_nearby_match.any():
            return
        is_candidate = is_nearby_match & (right - left >= 3 * tau)
        yield left[is_candidate], (right - left)[is_candidate]


def _find_periodic_region_boundaries(
    labels: WindowLabels, level: int, periodic_runs: Runs
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate (positions, periods) for runs with no synchronising position, such as ``ababa ababa``.

    The repeating unit of such a run is itself highly periodic, and its second copy starts within the first short
    period of a new region. The window after that period is therefore compared at every distance this scale covers.
    """
    tau = 2**level
    long_runs = periodic_runs.take(periodic_runs.lengths >= 3 * tau)
    anchors = np.repeat(long_runs.starts + long_runs.periods, 3 * tau)
    periods = np.tile(np.arange(3 * tau, 6 * tau), len(long_runs.starts))
    is_match = labels.equal(level + 1, anchors - periods, anchors)
    return (anchors - periods)[is_match], periods[is_match]


def _find_runs_with_period(symbols: np.ndarray, period: int) -> Runs:
    is_match = np.concatenate([[False], symbols[period:] == symbols[:-period], [False]])
    starts, ends = np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2).T
    return Runs(starts, ends + period, np.full(len(starts), period)).take(
        ends - starts >= period
    )


def _dedupe_by_smallest_period(*run_sets: Runs) -> Runs:
    """Deduplicate runs by (start, end), keeping the smallest period, since its multiples produce the same span."""
    runs = Runs(*map(np.concatenate, zip(*run_sets)))
    sorted_runs = runs.take(np.lexsort((runs.periods, runs.ends, runs.starts)))
    return sorted_runs.take(run_starts(sorted_runs.starts, sorted_runs.ends))
