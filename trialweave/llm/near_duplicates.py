"""Near-duplicate clustering and removal using a self-join on the Jaccard similarity of word shingles."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialweave.functions.text import null_to_empty
from trialweave.llm.batches import make_text_udf
from trialweave.llm.lsh_forest import ForestConfig, link_texts, find_linked_components
from trialweave.llm.shingles import minhash_labels
from trialweave.operators.skew import can_broadcast, skew_join
from trialweave.workspace import materialize


def cluster_near_duplicates(
    docs: DataFrame, config: ForestConfig = ForestConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for every row.

    Two rows are linked if their full texts meet the similarity threshold in ``config``. Words are split on ASCII
    whitespace and compared exactly, and a text shorter than a shingle counts as one shingle. ``n_links`` is the number
    of other rows a row is linked to, including exact duplicates. A cluster is a connected component, identified by its
    minimum ``doc_id``. Every link is verified exactly, and is found with a probability of at least the target recall.

    Exact duplicates are collapsed before the search. A text with no words, including null, has no links and forms a
    singleton cluster. Repeated rows count as exact duplicates; ids may be null or non-unique. Other columns are
    ignored, and empty input returns no rows.
    """
    return _assign_clusters(docs, config, count_links=True).select(
        "doc_id", "class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: ForestConfig = ForestConfig()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each ``cluster_near_duplicates`` cluster, with all its columns.

    Null ids sort last, and ties are broken by text digest. Only one copy of a repeated row is kept. Links are not
    counted, so the cost is linear in cluster size even for a very large cluster.
    """
    clustered = _assign_clusters(docs, config, count_links=False).filter(
        "class_size > 1"
    )
    row_counts = materialize(
        clustered.groupBy(
            F.struct("doc_id", "digest").alias("identity"), "is_first"
        ).count()
    )
    duplicates = row_counts.filter(~F.col("is_first") | (F.col("count") > 1))
    repeated_canonical = row_counts.filter(F.col("is_first") & (F.col("count") > 1))

    def filter_docs(identities: DataFrame, how: str) -> DataFrame:
        keys = _broadcast_if_small(
            identities.select(_row_key(F.col("identity")).alias("key"))
        )
        return docs.join(keys, _row_key(_identity(docs)) == keys["key"], how)

    unique_docs = filter_docs(duplicates, "left_anti")
    return (
        unique_docs
        if repeated_canonical.isEmpty()
        else unique_docs.union(
            filter_docs(repeated_canonical, "left_semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    )


def _assign_clusters(
    docs: DataFrame, config: ForestConfig, count_links: bool
) -> DataFrame:
    """Return the ``cluster_near_duplicates`` columns plus ``digest`` and ``is_first``, which flags canonical rows."""
    minhash = partial(minhash_labels, config.shingle_words, config.n_trees)
    sketch = make_text_udf(minhash, "n_words long, labels array<long>")("text").alias(
        "sketch"
    )
    rows = materialize(
        docs.select(_identity(docs).alias("row"), sketch).select("row.*", "sketch.*")
    )
    by_digest = rows.filter("n_words > 0").groupBy("digest")
    distinct_texts = by_digest.agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("n_copies"),
        *(F.first(name).alias(name) for name in ("n_words", "labels")),
    )
    texts = materialize(
        distinct_texts.withColumn("text_id", F.monotonically_increasing_id())
    )
    links = link_texts(texts, partial(_with_text, docs, texts), config, count_links)
    clustered = skew_join(
        rows.select("doc_id", "digest"),
        _summarize_clusters(texts, links),
        "digest",
        "left",
    )
    has_cluster = F.col("first").isNotNull()
    return clustered.select(
        "doc_id",
        "digest",
        F.when(has_cluster, F.col("first.doc_id"))
        .otherwise(F.col("doc_id"))
        .alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (~has_cluster | (F.col("first") == F.struct("doc_id", "digest"))).alias(
            "is_first"
        ),
    )


def _summarize_clusters(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links``, ``class_size`` and the canonical row (``first``) per ``digest`` with duplicates or links."""
    link_counts = links.groupBy("text_id").agg(
        F.sum("n_linked_rows").alias("n_linked_rows")
    )
    joined = texts.join(link_counts, "text_id", "left").join(
        find_linked_components(links), "text_id", "left"
    )
    n_links = (F.col("n_copies") - 1 + F.coalesce("n_linked_rows", F.lit(0))).alias(
        "n_links"
    )
    root = F.coalesce("root", "text_id").alias("root")
    members = materialize(
        joined.select("digest", "doc_id", "n_copies", n_links, root).filter(
            "n_links > 0"
        )
    )
    canonical_row = F.min_by(
        F.struct("doc_id", "digest"),
        F.struct(F.col("doc_id").isNull(), "doc_id", "digest"),
    )
    clusters = members.groupBy("root").agg(
        canonical_row.alias("first"), F.sum("n_copies").alias("class_size")
    )
    return skew_join(
        members.select("digest", "n_links", "root"), clusters, "root"
    ).drop("root")


def _with_text(docs: DataFrame, texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add the ``text`` for each ``text_id`` in ``wanted``, looked up from the first document with that text."""
    sources = texts.join(wanted.select("text_id").distinct(), "text_id")
    keys = materialize(
        sources.select("text_id", _row_key(F.struct("doc_id", "digest")).alias("key"))
    )
    text_lookup = docs.select(_row_key(_identity(docs)).alias("key"), "text").join(
        _broadcast_if_small(keys), "key"
    )
    return wanted.join(
        text_lookup.select("text_id", "text").dropDuplicates(["text_id"]).hint("merge"),
        "text_id",
    )


def _identity(docs: DataFrame) -> Column:
    return F.struct(
        docs["doc_id"].alias("doc_id"),
        F.unhex(F.sha2(null_to_empty(docs["text"]), 256)).alias("digest"),
    )


def _row_key(identity: Column) -> Column:
    """Build a 16-byte join key from both id and text digest, so a heavily duplicated text is not a hot key."""
    return F.unhex(
        F.md5(F.concat_ws(" ", identity["doc_id"], F.hex(identity["digest"])))
    )


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast the materialized ``keys`` if their row count is small enough, to avoid shuffling the corpus."""
    return F.broadcast(keys) if can_broadcast(keys.sparkSession, keys.count()) else keys
