"""Learn credential formats and distinguish credentials from ordinary text by likelihood ratio.

Labelled tokens are grouped into formats by prefix if the prefix is frequent, and otherwise by character classes and
length bucket. An automaton is inferred for each format. A token is then scored by comparing its likelihood under the
format with its likelihood under a background model of the corpus's own words, numbers and identifiers.
"""

import logging
import math
import pickle
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialweave.llm.batches import Columns, flatten_bytes, map_tasks
from trialweave.llm.grammars import Automaton, infer_automaton
from trialweave.llm.words import byte_class
from trialweave.operators.ordering import ordered_list, top_per_group
from trialweave.operators.skew import skew_join

_log = logging.getLogger(__name__)

# Characters that can appear in a key.
KEY_CHARS = byte_class(rb"[A-Za-z0-9+/_.-]")
_N_KEY_CHARS = sum(KEY_CHARS)

# A token must be at least 2 ** MIN_ODDS_BITS times as likely under a format as under the background model.
MIN_ODDS_BITS = 16.0

# Fewer than MIN_EXAMPLES would leave none to validate a format on. One in every _HELD_OUT_EVERY is held out.
MIN_EXAMPLES, _HELD_OUT_EVERY = 8, 4

# A prefix of this length defines its own format if its share of a kind's examples is higher than expected by chance.
_PREFIX_CHARS, _PREFIX_SHARE = 3, 1 / 400
_CHARACTER_CLASSES = {"A": "[A-Z]", "a": "[a-z]", "9": "[0-9]"}

# A token matches a format if its bits per character exceed the examples' average by at most _SLACK_BITS, and its
# length is within a factor of _LENGTH_SLACK of theirs.
_SLACK_BITS, _LENGTH_SLACK = 1.0, 1.25

# Words, numbers, identifiers and paths: single-case or camel-case parts joined by separators. A run of letters that
# matches _OVERLONG_WORD is too long to be a word.
_WORD_PART_PATTERN = r"(?:[A-Za-z]?[0-9]*(?:[A-Z]?[a-z]{2,}[0-9]*)*|[A-Z]+[0-9]*)"
_WORDS = rf"^{_WORD_PART_PATTERN}(?:[/_.-]+{_WORD_PART_PATTERN})*$"
_OVERLONG_WORD = r"[a-z]{24}|[A-Z]{24}"

# Weight of uniform smoothing in the background model, so that no bigram has zero probability.
_NOISE = 0.1

# Base used to encode ASCII bigrams as integer IDs. A space marks the start or end of a token.
_N_CODES = 128


class SamplingConfig(NamedTuple):
    """Sampling limits for fitting automata: up to ``max_examples`` whole tokens per format, selected by hash.

    Each sample is capped at ``max_chars`` characters but always includes the first ``MIN_EXAMPLES`` tokens, so long
    tokens give a smaller sample but are never excluded. Exceeding ``max_formats`` raises an error.
    """

    max_examples: int = 500
    max_chars: int = 2**18
    max_formats: int = 4096


class BackgroundModel:
    """A character bigram model of word-like tokens, used to measure a token's surprisal as ordinary text."""

    def __init__(self, bigram_counts: dict[int, int]):
        counts = np.zeros((_N_CODES, _N_CODES))
        counts.ravel()[list(bigram_counts)] = list(bigram_counts.values())
        # Back off to the unigram distribution when the preceding character is rare.
        unigram_probs = (counts.sum(axis=0) + 1) / (counts.sum() + _N_KEY_CHARS + 1)
        bigram_probs = (counts + unigram_probs) / (
            counts.sum(axis=1, keepdims=True) + 1
        )
        self._bits = -np.log2((1 - _NOISE) * bigram_probs + _NOISE / (_N_KEY_CHARS + 1))

    def bits(self, token: str) -> float:
        """Return the token's surprisal in bits (its negative log2 probability)."""
        codes = np.frombuffer(f" {token} ".encode("ascii", "replace"), np.uint8)
        bits = float(self._bits[codes[:-1], codes[1:]].sum())
        # Cap a numeric token's surprisal at that of random digits, even if numbers are rare in the corpus.
        return min(bits, len(token) * math.log2(10)) if token.isdigit() else bits


class CredentialFormat(NamedTuple):
    """A learned credential format: a ``prefix`` followed by a body modelled by ``automaton``.

    Word-like tokens can match only if ``takes_words`` is true.
    """

    name: str
    prefix: str
    lengths: range
    takes_words: bool
    automaton: Automaton
    max_bits_per_char: float

    def admits(self, tokens: pa.Array) -> pa.Array:
        """Return a boolean mask of the tokens whose prefix, length and shape are valid for this format."""
        length = pc.binary_length(tokens)
        mask = pc.and_(
            pc.greater_equal(length, self.lengths.start),
            pc.less(length, self.lengths.stop),
        )
        mask = pc.and_(mask, pc.starts_with(tokens, self.prefix))
        if self.takes_words:
            return mask
        return pc.replace_with_mask(
            mask, mask, pc.invert(is_word_like(tokens.filter(mask)))
        )

    def odds_bits(self, token: str, ordinary: BackgroundModel) -> float:
        """Return the log2 odds of this format against the background model, for a token that passes ``admits``."""
        body = token.removeprefix(self.prefix)
        bits = self.automaton.bits(body)
        return (
            ordinary.bits(token) - bits
            if bits <= self.max_bits_per_char * len(body)
            else -math.inf
        )


class FormatModel(NamedTuple):
    """The accepted ``formats``, the background model (``ordinary``), and the reason for each ``rejected`` format."""

    formats: list[CredentialFormat]
    ordinary: BackgroundModel
    rejected: dict[str, str]

    def score(self, tokens: pa.Array) -> dict[int, tuple[float, str]]:
        """Map the index of each token admitted by any format to its highest log odds and that format's name."""
        best_matches = {}
        for fmt in self.formats:
            for index in pc.indices_nonzero(fmt.admits(tokens)).to_pylist():
                candidate = (
                    fmt.odds_bits(tokens[index].as_py(), self.ordinary),
                    fmt.name,
                )
                best_matches[index] = max(best_matches.get(index, candidate), candidate)
        return best_matches


def is_word_like(tokens: pa.Array) -> pa.Array:
    """Return whether each token looks like a word, number, identifier or path."""
    return pc.and_not(
        pc.match_substring_regex(tokens, _WORDS),
        pc.match_substring_regex(tokens, _OVERLONG_WORD),
    )


def count_background_bigrams(tokens: pa.Array, n_occurrences: np.ndarray) -> np.ndarray:
    """Count the character bigrams in word-like tokens, returning an array indexed by bigram ID."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", tokens.cast(pa.string()), "", " ")
    )
    codes = np.frombuffer(data, np.uint8).astype(np.intp)
    weights = np.repeat(
        n_occurrences * is_word_like(tokens).to_numpy(zero_copy_only=False),
        np.diff(offsets),
    )
    weights[offsets[1:] - 1] = 0
    return np.bincount(_N_CODES * codes[:-1] + codes[1:], weights[:-1]).astype(np.int64)


def fit_formats(
    examples: DataFrame,
    ordinary: BackgroundModel,
    noisy_kinds: Sequence[str] = (),
    config: SamplingConfig = SamplingConfig(),
) -> FormatModel:
    """Fit formats on the executors from a materialized table of distinct, nonempty ``kind`` and ``token`` pairs.

    A format is rejected, and the reason logged, if it has fewer than ``MIN_EXAMPLES`` examples or fails to distinguish
    most of its held-out examples from ordinary text. Examples of ``noisy_kinds`` may be mislabelled, as in
    ``token = self.cache``, so their formats are also rejected if at least half of the examples are word-like.
    """
    sampled = top_per_group(
        _assign_formats(examples),
        ["format"],
        [F.xxhash64("token"), "token"],
        config.max_examples,
    )
    n_chars = F.sum(F.length("token")).over(
        Window.partitionBy("format").orderBy("place")
    )
    capped = sampled.withColumn(
        "fits", (F.col("place") <= MIN_EXAMPLES) | (n_chars <= config.max_chars)
    ).filter("fits")
    groups = capped.groupBy(
        "format", "prefix", F.col("kind").isin(list(noisy_kinds)).alias("is_doubtful")
    )
    samples = groups.agg(ordered_list(F.col("token"), ["place"]).alias("tokens"))
    fitted = map_tasks(
        samples, partial(_fit_format_batches, ordinary), "format string, outcome binary"
    )
    results = {
        name: pickle.loads(payload)
        for name, payload in sorted(fitted.take(config.max_formats + 1))
    }
    if len(results) > config.max_formats:
        raise ValueError(
            f"the credentials have more than {config.max_formats} formats; raise max_formats"
        )
    rejected = {
        name: reason for name, reason in results.items() if isinstance(reason, str)
    }
    for name, reason in rejected.items():
        _log.info("format %s is not used: %s", name, reason)
    return FormatModel(
        [fmt for name, fmt in results.items() if name not in rejected],
        ordinary,
        rejected,
    )


def _assign_formats(examples: DataFrame) -> DataFrame:
    """Add each example's ``format`` and ``prefix``. The prefix is empty for formats defined by shape."""
    with_prefix = examples.withColumn("opening", F.left("token", F.lit(_PREFIX_CHARS)))
    counts = with_prefix.groupBy("kind", "opening").count()
    totals = counts.groupBy("kind").agg(F.sum("count").alias("total"))
    frequent = skew_join(counts.filter(F.col("count") >= MIN_EXAMPLES), totals, "kind")
    prefixes = frequent.filter(F.col("count") >= _PREFIX_SHARE * F.col("total"))
    joined = skew_join(
        with_prefix,
        prefixes.selectExpr("kind", "opening", "opening AS prefix"),
        ["kind", "opening"],
        "left",
    )
    char_classes = (
        F.when(F.col("token").rlike(pattern), symbol)
        for symbol, pattern in _CHARACTER_CLASSES.items()
    )
    length_bucket = F.pow(F.lit(2), F.length(F.bin(F.length("token"))) - 1).cast("long")
    shape = F.format_string("[%s]{%d,}", F.concat_ws("", *char_classes), length_bucket)
    name = F.concat_ws("/", "kind", F.coalesce("prefix", shape)).alias("format")
    return joined.select(
        "kind", "token", name, F.coalesce("prefix", F.lit("")).alias("prefix")
    )


def _fit_format_batches(
    ordinary: BackgroundModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        yield {
            "format": [row["format"]],
            "outcome": [cloudpickle.dumps(_fit_format(ordinary, *row.values()))],
        }


def _fit_format(
    ordinary: BackgroundModel, name: str, prefix: str, is_noisy: bool, tokens: list[str]
) -> CredentialFormat | str:
    """Fit and validate a format on ``tokens``, returning either the format or the reason it was rejected."""
    mostly_words = pc.mean(is_word_like(pa.array(tokens))).as_py() >= 1 / 2
    if len(tokens) < MIN_EXAMPLES:
        return f"it has only {len(tokens)} example(s)"
    if is_noisy and mostly_words:
        return "its examples read as words or identifiers"

    def fit(examples: list[str]) -> CredentialFormat:
        bodies = [example.removeprefix(prefix) for example in examples]
        sizes = list(map(len, examples))
        automaton = infer_automaton(bodies, _N_KEY_CHARS)
        lengths = range(
            math.ceil(min(sizes) / _LENGTH_SLACK),
            math.floor(max(sizes) * _LENGTH_SLACK) + 1,
        )
        mean_bits = sum(map(automaton.bits, bodies)) / sum(map(len, bodies))
        return CredentialFormat(
            name,
            prefix,
            lengths,
            mostly_words or bool(prefix),
            automaton,
            mean_bits + _SLACK_BITS,
        )

    held_out = tokens[::_HELD_OUT_EVERY]
    candidate = fit(
        [token for index, token in enumerate(tokens) if index % _HELD_OUT_EVERY]
    )
    n_detected = sum(
        candidate.odds_bits(token, ordinary) >= MIN_ODDS_BITS for token in held_out
    )
    if 2 * n_detected < len(held_out):
        return f"it tells only {n_detected} of {len(held_out)} held-out examples from ordinary text"
    return fit(tokens)
