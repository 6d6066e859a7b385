"""Detection of periodic repeats, such as scraped menus or degenerate generations, and collapsing each to one period."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialweave.llm.batches import Columns, offsets, make_text_udf
from trialweave.llm.synchronising_sets import find_runs
from trialweave.llm.words import WordBatch, replace_spans

# Shorter repeats, like "very very", are ordinary language.
MIN_RUN_WORDS = 12

_RESULT_SCHEMA = "n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

# A batch's longest repeat sets how many scales are searched, so small batches let most texts skip the large scales.
_BATCH_BYTES = 2**18


def detect_periodic_runs(text: Column | str, min_words: int = MIN_RUN_WORDS) -> Column:
    """Return a struct column with the full text's ``n_words``, ``runs``, ``n_dropped`` and ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of at least
    ``min_words`` words that contains its smallest ``period`` at least twice. Its ``start`` is a zero-based word
    index. Runs may nest and overlap, and are ordered by start and then by period.

    A word is dropped if it falls after the first period of any run containing it. ``collapsed`` omits these words and
    the whitespace between them, and is null if the text has no runs. A null or empty text has no words.

    There is no limit on the period. Each text is held in memory by a single task, which needs about 100 bytes per
    word, plus 4 more for each doubling of the length of its longest repeat.
    """
    return make_text_udf(
        partial(_detect_runs_batch, min_words), _RESULT_SCHEMA, _BATCH_BYTES
    )(text)


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and the collapsed ``text``; see ``detect_periodic_runs``.

    No shuffle is needed. Rows are processed independently, including duplicates and null ids, and a null text stays
    null. Other columns are ignored, and empty input returns no rows.
    """
    with_runs = docs.select(
        "doc_id", "text", detect_periodic_runs("text", min_words).alias("found")
    )
    collapsed = F.coalesce("found.collapsed", "text").alias("text")
    return with_runs.select(
        "doc_id", "found.n_words", "found.runs", "found.n_dropped", collapsed
    )


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Collapse the runs in ``text``, keeping all rows and columns of ``docs``. Texts without a run are unchanged."""
    return docs.withColumn(
        "text", F.coalesce(detect_periodic_runs("text", min_words)["collapsed"], "text")
    )


def _detect_runs_batch(min_words: int, texts: pa.Array) -> Columns:
    words = WordBatch(texts)
    # Give each text a disjoint symbol range, so the batch can be searched as one sequence without runs crossing texts.
    runs = find_runs(words.owner << 32 | words.numbered()[0])
    runs = runs.take(runs.lengths >= min_words)
    dropped = words.covered(runs.starts + runs.periods, runs.lengths - runs.periods)
    relative_starts = runs.starts - words.bounds[words.owner[runs.starts]]
    run_structs = pa.StructArray.from_arrays(
        [relative_starts, runs.lengths, runs.periods], ["start", "length", "period"]
    )
    return {
        "n_words": words.counts,
        "n_dropped": words.count(dropped),
        "runs": pa.ListArray.from_arrays(
            offsets(words.count(runs.starts)).astype(np.int32), run_structs
        ),
        "collapsed": replace_spans(texts, words.spans(*words.runs(dropped)), ""),
    }
