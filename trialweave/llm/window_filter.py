"""A size-bounded Bloom filter built with Spark. False positives are possible; false negatives are not."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialweave.llm.batches import Columns, map_tasks
from trialweave.llm.words import chain_hashes

# Caps the filter at 64 MB. With one cell per member, the false positive rate is about one in a million.
MAX_CELLS = 2**23

# Each probe selects one 64-bit cell for a member and sets up to _BITS_PER_PROBE bits in it.
_N_PROBES, _BITS_PER_PROBE = 2, 5


def build_filter(members: DataFrame, n_cells: int) -> np.ndarray:
    """Build a Bloom filter of at most ``MAX_CELLS`` cells from the 64-bit ``hash`` column of ``members``."""
    cells = np.zeros(min(max(n_cells, 1), MAX_CELLS), np.uint64)
    n_cells = len(cells)

    def emit_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for probe in range(_N_PROBES):
                cell_indices, bitmasks = _compute_probe_bits(
                    batch["hash"].to_numpy().view(np.uint64), probe, n_cells
                )
                yield {"place": cell_indices, "bits": bitmasks.view(np.int64)}

    cell_updates = map_tasks(
        members.select("hash"), emit_bitmasks, "place int, bits long"
    )
    nonzero_cells = (
        cell_updates.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    cells[nonzero_cells["place"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    return cells


def find_possible_members(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the ``hashes`` that the filter might contain."""
    candidates = np.arange(len(hashes))
    for probe in range(_N_PROBES):
        cell_indices, bitmasks = _compute_probe_bits(
            hashes[candidates], probe, len(cells)
        )
        candidates = candidates[cells[cell_indices] & bitmasks == bitmasks]
    return candidates


def _compute_probe_bits(
    hashes: np.ndarray, probe: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    probe_hashes = chain_hashes(chain_hashes(hashes, np.uint64(probe)), hashes)
    bitmasks = np.zeros(len(hashes), np.uint64)
    for shift in range(0, 6 * _BITS_PER_PROBE, 6):
        bitmasks |= np.uint64(1) << (probe_hashes >> np.uint64(shift) & np.uint64(63))
    return ((probe_hashes >> np.uint64(32)) % np.uint64(n_cells)).astype(
        np.int32
    ), bitmasks
