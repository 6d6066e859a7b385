"""Jobs that transform the feed into typed trials and drug mentions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.operators import aliases, cleaning, enrich
from trialweave.operators.ordering import with_previous_row
from trialweave.operators.skew import skew_join
from trialweave.sources.sinks import publish_table
from trialweave.sources.tables import Tables


def drop_empty_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the feed without its all-null columns and report which columns were kept.

    Returns one row per feed column with its position (``col_no``), its non-null count (``n_filled``) and a
    ``kept`` flag.
    """
    trials_df = Tables(spark, data_dir).scan("trials")
    non_null_counts = cleaning.count_non_nulls(trials_df)
    # A table needs at least one column, so an empty feed keeps its full schema.
    keep_cols = () if any(non_null_counts.values()) else trials_df.columns
    publish_table(
        output_dir,
        "trials",
        cleaning.drop_empty_columns(trials_df, keep_cols, non_null_counts),
    )
    column_stats = [
        F.struct(F.lit(name), F.lit(position), F.lit(count).cast("long"))
        for position, (name, count) in enumerate(non_null_counts.items())
    ]
    report_df = spark.tvf.inline(F.array(*column_stats)).toDF(
        "column_name", "col_no", "n_filled"
    )
    return report_df.withColumn("kept", F.col("n_filled") > 0)


def clean_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each HTML link in the feed into a trial ID and URL, and convert flags to booleans.

    No rows are dropped. A value that is not a plain link is used as the ``trial_id``, and a flag other than ``Y``
    or ``N`` becomes null.
    """
    typed_df = cleaning.map_flags(
        cleaning.extract_anchors(Tables(spark, data_dir).trials)
    )
    return typed_df.select(
        "row_ord",
        "raw_id",
        "trial_id",
        "trial_url",
        "title",
        "drugs",
        "trial_type",
        "ctl",
        "ma",
        "posted_at",
    )


def clean_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each trial's drug list into one corrected row per mention, filtering out non-drugs.

    ``raw_drug`` is the original name and ``drug`` is the corrected name. ``pos`` is the position in the original
    list, so dropped non-drugs leave gaps.
    """
    tables = Tables(spark, data_dir)
    mentions_df = cleaning.extract_drug_mentions(
        cleaning.extract_anchors(tables.trials), tables.corrections
    )
    return mentions_df.select(
        "row_ord", "pos", "trial_id", "raw_drug", "drug", "trial_type"
    )


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join mentions to catalog spellings on the lowercase name.

    A mention yields one row per matching ``spelling`` and catalog row (``compound_ord``), which exposes shared
    aliases. These columns are null for unmatched mentions.
    """
    tables = Tables(spark, data_dir)
    alias_index_df = aliases.build_alias_index(tables.compounds).select(
        "alias", F.col("row_ord").alias("compound_ord"), "spelling", "compound_name"
    )
    resolved_df = aliases.resolve_aliases(
        cleaning.extract_drug_mentions(tables.trials, tables.corrections),
        alias_index_df,
    )
    return resolved_df.select(
        "row_ord", "pos", "compound_ord", "spelling", "drug", "compound_name"
    )


def collect_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group mentions by drug spelling and collect their trial links in feed order.

    The catalog is not used, so drugs missing from it are included. Returns one row per ``drug`` with
    ``n_mentions`` and the links in ``trials_html``.
    """
    tables = Tables(spark, data_dir)
    return enrich.collect_trials(
        cleaning.extract_drug_mentions(tables.trials, tables.corrections)
    )


def collect_trial_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each drug's trials into numbered blocks of bounded size, for lists too large for one cell."""
    tables = Tables(spark, data_dir)
    return enrich.collect_trial_blocks(
        cleaning.extract_drug_mentions(tables.trials, tables.corrections)
    )


def trial_drug_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the drug lists of consecutive versions of each trial.

    Each row of a trial is a version, ordered by posting time. Returns one row per ``lower_name`` that was ``added``
    or ``removed`` between the versions ``previous_ord`` and ``row_ord``. Order, case and duplicates within a list
    are ignored.
    """
    tables = Tables(spark, data_dir)
    versions_df = cleaning.filter_identified_trials(tables.trials).select(
        "trial_id", "posted_at", "row_ord", "drugs"
    )
    revised_trials_df = (
        versions_df.groupBy("trial_id").count().filter(F.col("count") > 1)
    )
    version_pairs_df = with_previous_row(
        skew_join(versions_df, revised_trials_df, "trial_id", "left_semi"),
        "trial_id",
        ["posted_at", "row_ord"],
    )

    revision_keys = ["row_ord", "trial_id", "previous_ord"]
    old_and_new_drugs = F.posexplode(F.array("previous.drugs", "drugs")).alias(
        "is_new", "drugs"
    )
    changed_df = version_pairs_df.filter(
        ~F.equal_null("drugs", "previous.drugs")
    ).withColumn("previous_ord", F.col("previous.row_ord"))
    mentions_df = cleaning.extract_lowercase_mentions(
        changed_df.select(*revision_keys, old_and_new_drugs), tables.corrections
    )
    presence_df = mentions_df.groupBy(*revision_keys, "lower_name").agg(
        F.min("is_new").alias("first"), F.max("is_new").alias("last")
    )
    change_type = (
        F.when(F.col("first") == 1, "added").otherwise("removed").alias("change")
    )
    return presence_df.filter(F.col("first") == F.col("last")).select(
        "row_ord", "lower_name", "trial_id", "previous_ord", change_type
    )
