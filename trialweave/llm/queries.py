"""Jobs that run the corpus operators on the tables in a data directory.

Each job reports on every input row, replacing long texts and token lists with digests so that runs are cheap to
compare. Use the operators directly to get the texts, spans and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.llm import (
    chat,
    collocations,
    decontamination,
    language,
    near_duplicates,
    packing,
    periodic_runs,
    quality,
    quality_classifier,
    repeats,
    secret_scan,
)
from trialweave.llm.token_files import read_token_files, write_token_files
from trialweave.llm.tokenizing import resolve_tokenizer_path
from trialweave.operators.partitioning import repartition_if_needed
from trialweave.sources.tables import Tables
from trialweave.workspace import new_shared_path

# Tokenizer vocabulary files and their end-of-document token ids.
EXPORT_TOKENIZER = "byte_bpe_50k.json"
EXPORT_END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across all cores if it has too few row groups."""
    return repartition_if_needed(
        Tables(spark, data_dir).scan("documents"), min_splits=2
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess which documents are suitable for training, using quality rules learned from ``labels``.

    Returns one row per document: its main statistics, whether it fails the base checks, whether it is ``kept``, and
    the learned ``rule`` that rejects it, if any.
    """
    assessed = quality.assess_quality(
        read_documents(spark, data_dir), Tables(spark, data_dir).scan("labels")
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assessed.select("doc_id", *stat_columns, "base_failed", "kept", "rule")


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as memory-mappable token files and summarize the file contents.

    Returns one row per document: its start offset in the corpus, its token count and the CRC-32 of its token ids.
    """
    docs = Tables(spark, data_dir).scan("documents")
    token_dir = output_dir or new_shared_path(spark, "tokens")
    write_token_files(
        docs,
        token_dir,
        resolve_tokenizer_path(EXPORT_TOKENIZER, tokenizer_dir),
        EXPORT_END_ID,
    )
    exported = read_token_files(spark, token_dir)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document after training on 75% of them.

    The remaining 25% are marked ``held_out`` so that they can be used to measure accuracy.
    """
    docs = read_documents(spark, data_dir)
    held_out = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(2))
    predicted = language.identify_languages(
        docs, language.learn_prototypes(docs.filter(~held_out))
    )
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 4,096-token sequences of roughly equal compute cost.

    Returns one row per document piece: its token range, the CRC-32 of its token ids, and its sequence id and offset.
    """
    return build_packed_pieces(read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials in the documents using fixed patterns and formats learned from their matches.

    Returns one row per document: the match count per pattern, a digest of the match positions, and all ``spans`` as
    ``kind:start:end``, sorted by start and kind. Spans cover the full match, so an assignment starts at the key name.
    """
    docs = read_documents(spark, data_dir)
    scanned = secret_scan.find_secrets(docs, secret_scan.learn_formats(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        rank = F.array_position(
            F.lit([*secret_scan.PATTERNS, secret_scan.LEARNED_KIND]), secret.kind
        )
        span = F.concat_ws(":", secret.kind, secret.match_start, secret.end)
        return F.struct(
            secret.match_start.alias("start"), rank.alias("rank"), span.alias("span")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of at least 35 words that occurs more than once in the corpus.

    Returns one row per document: total and removed word counts, and a digest of the space-joined remaining words.
    """
    cleaned = repeats.remove_repeats(Tables(spark, data_dir).scan("documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _words_digest("text").alias("kept_sha256")
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that share ten consecutive words with a ``benchmark`` item, or contain a shorter item in full.

    Returns one row per document: total and matched word counts, and the count and digest of the matched items.
    """
    benchmark = Tables(spark, data_dir).scan("benchmark")
    contamination = decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.8.

    Returns one row per document: the minimum id in its cluster as ``class_id``, and its number of near-duplicates.
    """
    return near_duplicates.cluster_near_duplicates(
        read_documents(spark, data_dir)
    ).select("doc_id", "class_id", "n_links")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a byte-level network trained on 80% of ``labels``.

    Returns one row per document: its ``score`` from 0 to 1 and the ``predicted`` label. The remaining 20% are marked
    ``held_out`` so that they can be used to measure accuracy.
    """
    docs = read_documents(spark, data_dir)
    labels = Tables(spark, data_dir).scan("labels")
    held_out = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(0))
    network = quality_classifier.train_quality_classifier(
        docs, labels.filter(~held_out)
    )
    scored = quality_classifier.score_quality(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def list_collocations(
    spark: SparkSession, data_dir: str, per_language: int = 2000
) -> DataFrame:
    """List the top collocations per language among phrases of two to five words that occur at least 100 times.

    Returns one row per ``rank``: ``a`` is the phrase count, ``n`` the total word count, and ``l`` and ``r`` the counts
    of the two parts of its weakest split. ``score`` is the ratio of observed to expected frequency, in thousandths.
    """
    top_ranked = collocations.mine_collocations(read_documents(spark, data_dir)).filter(
        F.col("rank") <= per_language
    )
    return top_ranked.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "total_words": "n"}
    )


def find_looping_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periodic runs: spans of at least twelve words in which the same text repeats consecutively.

    Returns one row per document: its run count, its longest run, and digests of all runs and of the collapsed text.
    """
    return audit_periodic_runs(read_documents(spark, data_dir))


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation in ``conversations`` as a single training text with its loss spans.

    A table with ``message_id``, ``parent_id`` and ``score`` is treated as reply trees, and the best path in each tree
    is used. Otherwise each ``turn`` is treated as a reply to the previous one.
    """
    messages = Tables(spark, data_dir).scan("conversations")
    has_branches = {"message_id", "parent_id", "score"} <= set(messages.columns)
    formatted = (
        chat.format_reply_trees(messages)
        if has_branches
        else chat.format_transcripts(messages)
    )
    return formatted.select("conv_id", "text", "loss_spans")


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the ``pack_documents`` output for ``docs``, plus the ``token_ids`` of each piece."""
    sequences = packing.pack_sequences(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    pieces = packing.explode_sequence_pieces(sequences)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format and re-parse flat transcripts, returning counts and digests of the turns and the text in loss spans."""
    parsed = chat.format_transcripts(turns).select(
        "conv_id",
        chat.parse_turns("text").alias("turns"),
        F.array_join(chat.masked_texts("text", "loss_spans"), "").alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def audit_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return the ``find_looping_text`` output for ``docs``.

    Ties for the longest run are broken by earliest start, then shortest period; its columns are null if there are no
    runs. ``exponent_milli`` is the run length divided by its period, in thousandths.
    """
    runs = F.col("runs")
    longest = F.get(
        runs,
        F.array_position(runs["length"], F.array_max(runs["length"])).cast("int") - 1,
    )
    lines = F.transform(
        runs,
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        periodic_runs.find_periodic_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size(runs).cast("long").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            _words_digest("text").alias("collapsed_sha256"),
        )
    )


def _words_digest(text_column: str) -> Column:
    """Return the SHA-256 of a text's words joined by single spaces. Null is treated as empty text."""
    normalized = F.regexp_replace(
        F.coalesce(text_column, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return F.sha2(F.trim(normalized), 256)
