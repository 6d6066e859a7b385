"""Detect credentials using regex patterns and formats learned from examples.

The patterns match secrets with explicit markers, such as ``token = "..."``. These matches, plus any credentials
supplied by the caller, are the labelled examples from which ``credential_formats`` infers one automaton per format.
Every token in the corpus is then scored. A token that is much more likely under a learned format than under the
background model is also flagged as a secret, even without an explicit marker.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.llm.batches import Columns, map_texts, cache_per_worker, make_text_udf
from trialweave.llm.credential_formats import (
    KEY_CHARS,
    MIN_ODDS_BITS,
    FormatModel,
    BackgroundModel,
    SamplingConfig,
    count_background_bigrams,
    fit_formats,
)
from trialweave.llm.words import WordBatch, replace_spans
from trialweave.workspace import materialize

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED_KIND = "format"
PLACEHOLDER = "[REDACTED]"

# Assignments are prone to false positives: the value assigned to ``token`` is often just another variable.
_LOW_CONFIDENCE_KINDS = ("assign",)


class _Finding(NamedTuple):
    kind: str
    start: int
    end: int
    match_start: int
    format: str | None = None
    odds_bits: float | None = None


def learn_formats(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    sampling: SamplingConfig = SamplingConfig(),
) -> FormatModel:
    """Learn credential formats from ``PATTERNS`` matches in ``docs`` and from ``credentials`` (``kind``, ``token``).

    Automata are fitted on a sample of examples of any length, bounded by ``sampling``. The background model uses
    all documents. The returned model lists each rejected format with the reason. Null, empty and duplicate examples
    are ignored; if no examples remain, the model has no formats.
    """
    extracted_df = map_texts(
        docs.select("text"),
        _extract_examples_and_bigrams,
        "kind string, token string, pair int, n long",
    )
    if credentials is not None:
        extracted_df = extracted_df.unionByName(
            credentials.select("kind", "token").dropna(), allowMissingColumns=True
        )
    token = F.trim("token", F.lit(".=")).alias("token")
    extracted_df = materialize(
        extracted_df.groupBy("kind", token, "pair").agg(F.sum("n").alias("n"))
    )
    # Safe to collect: there are at most 68 x 68 bigrams.
    background = BackgroundModel(
        dict(extracted_df.select("pair", "n").dropna().collect())
    )
    return fit_formats(
        extracted_df.filter(F.col("token") != "").select("kind", "token"),
        background,
        _LOW_CONFIDENCE_KINDS,
        sampling,
    )


def detect_secrets(
    spark: SparkSession,
    text: Column | str,
    model: FormatModel,
    min_odds_bits: float = MIN_ODDS_BITS,
) -> Column:
    """Return a struct column with all ``secrets`` in the text and, if any were found, the ``redacted`` text.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. Secrets are sorted
    by start, then by kind in ``PATTERNS`` order, and pattern matches may overlap. Learned-format matches not fully
    covered by pattern matches are added with kind ``format``, along with their ``format`` and ``odds_bits``.
    Null or empty text has no secrets.

    ``match_start`` is the offset of the full match. For assignments it points to the key name, which is not redacted;
    otherwise it equals ``start``.
    """
    secret_type = "struct<kind: string, start: long, end: long, match_start: long, format: string, odds_bits: double>"
    schema = f"secrets array<{secret_type}>, redacted string"
    return make_text_udf(
        partial(_scan, cache_per_worker(spark, lambda: model), min_odds_bits), schema
    )(text)


def find_secrets(
    docs: DataFrame, model: FormatModel, min_odds_bits: float = MIN_ODDS_BITS
) -> DataFrame:
    """Return only ``doc_id`` and ``secrets`` (see ``detect_secrets``) for every row, without a shuffle."""
    scan_result = detect_secrets(docs.sparkSession, "text", model, min_odds_bits)
    return docs.select("doc_id", scan_result["secrets"].alias("secrets"))


def redact_secrets(
    docs: DataFrame, model: FormatModel, min_odds_bits: float = MIN_ODDS_BITS
) -> DataFrame:
    """Replace each secret in ``text`` with ``PLACEHOLDER``, preserving all rows, columns and nulls."""
    redacted = detect_secrets(docs.sparkSession, "text", model, min_odds_bits)[
        "redacted"
    ]
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def _find_pattern_matches(texts: pa.Array) -> Iterator[tuple[int, str, _Finding]]:
    """Yield (row index, secret, finding) for each regex match, grouped by kind."""
    for kind, (pattern, min_chars) in PATTERNS.items():
        regex = re.compile(pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in regex.finditer(texts[row].as_py()):
                if len(secret := match[regex.groups]) >= min_chars:
                    yield row, secret, _Finding(
                        kind, *match.span(regex.groups), match.start()
                    )


def _candidates(texts: pa.Array) -> tuple[WordBatch, np.ndarray, pa.Array]:
    """Return the runs of ``KEY_CHARS``, their token ids, and the vocabulary with leading and trailing dots trimmed."""
    candidates = WordBatch(texts, KEY_CHARS)
    token_ids, vocabulary = candidates.numbered()
    return candidates, token_ids, pc.ascii_trim(vocabulary.cast(pa.large_string()), ".")


def _extract_examples_and_bigrams(batch: pa.RecordBatch) -> Columns:
    """Return one row per distinct labelled secret and one row per background character bigram, with its count."""
    examples = {
        (finding.kind, secret, None, None)
        for _, secret, finding in _find_pattern_matches(batch["text"])
    }
    _, token_ids, tokens = _candidates(batch["text"])
    counts = count_background_bigrams(tokens, np.bincount(token_ids))
    rows = [
        *examples,
        *((None, None, bigram, counts[bigram]) for bigram in np.flatnonzero(counts)),
    ]
    return {
        name: [row[i] for row in rows]
        for i, name in enumerate(("kind", "token", "pair", "n"))
    }


def _find_format_matches(
    model: FormatModel, min_odds_bits: float, texts: pa.Array
) -> Iterator[tuple[int, _Finding]]:
    """Yield (row index, finding) for tokens scoring at least ``min_odds_bits``. Each distinct token is scored once."""
    candidates, token_ids, tokens = _candidates(texts)
    scores = {
        token_id: score
        for token_id, score in model.score(tokens).items()
        if score[0] >= min_odds_bits
    }
    match_indices = np.flatnonzero(np.isin(token_ids, list(scores)))
    spans = (
        span
        for row_spans in candidates.spans(match_indices, match_indices)
        for span in row_spans
    )
    for i, (_, raw_end) in zip(match_indices, spans):
        start = raw_end - len(
            candidates.data[candidates.starts[i] : candidates.ends[i]].lstrip(b".")
        )
        odds_bits, format_name = scores[token_ids[i]]
        end = start + len(tokens[token_ids[i]].as_py())
        yield candidates.owner[i], _Finding(
            LEARNED_KIND, start, end, start, format_name, odds_bits
        )


def _scan(
    model: Callable[[], FormatModel], min_odds_bits: float, texts: pa.Array
) -> Columns:
    findings = [[] for _ in range(len(texts))]
    match_masks = {}
    lengths = pc.utf8_length(texts).to_pylist()
    for row, _, finding in _find_pattern_matches(texts):
        findings[row].append(finding)
        if row not in match_masks:
            match_masks[row] = np.zeros(lengths[row], bool)
        match_masks[row][finding.start : finding.end] = True
    for row, finding in _find_format_matches(model(), min_odds_bits, texts):
        if (
            row not in match_masks
            or not match_masks[row][finding.start : finding.end].all()
        ):
            findings[row].append(finding)
    spans = (
        [(finding.start, finding.end) for finding in row_findings]
        for row_findings in findings
    )
    return {
        "secrets": [
            sorted(row_findings, key=lambda finding: finding.start)
            for row_findings in findings
        ],
        "redacted": replace_spans(texts, spans, PLACEHOLDER),
    }
