"""Builds a single curation worklist with a proposed action for every missing name."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.operators.aliases import exclude_ignored, find_unresolved_names
from trialweave.operators.cleaning import aggregate_mentions
from trialweave.operators.dedupe import dedupe_keep_first
from trialweave.operators.enrich import LIST_SEPARATOR
from trialweave.operators.identifiers import lookup_identifiers
from trialweave.operators.ordering import number_rows, ordered_join
from trialweave.plans.curation.corrections import find_nearest_aliases
from trialweave.plans.curation.identifiers import match_by_identifier
from trialweave.plans.curation.names import REPURPOSING, resolve_ingredients
from trialweave.sources.sinks import publish, write_tsv
from trialweave.sources.tables import Tables
from trialweave.workspace import materialize, materialize_all


def triage_missing_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a prioritized worklist with a proposed action for each missing name.

    The first matching rule below determines a name's ``action`` and ``proposal``:

    - ``add_alias``: one of its registry identifiers is in the catalog. Proposes the best-ranked matching compound.
    - ``add_compound``: it is in the registry. Proposes its identifiers, best first.
    - ``split``: it combines two or more ingredients that are all in the catalog. Proposes their compounds.
    - ``correct``: it is within two edits of an alias. Proposes that alias's compound.
    - ``ignore``: it appears in a non-repurposing trial. Proposes the first such trial's type, which may be null.
    - ``review``: no other rule matches, so nothing is proposed.

    Overwrites the ``worklist`` TSV in ``output_dir``, where ``priority`` 1 has the highest ``n_mentions``.
    Inputs are not modified, and proposals are independent of each other.
    """
    tables = Tables(spark, data_dir)
    counts = aggregate_mentions(
        tables.trials, tables.corrections, by=["trial_type"], row_ord=F.min("row_ord")
    )
    counts = materialize(
        exclude_ignored(
            find_unresolved_names(counts, tables.compounds), tables.ignored_names
        )
    )
    names = materialize(
        counts.groupBy("drug").agg(F.sum("n_mentions").alias("n_mentions"))
    )

    rules = (
        _propose_aliases(names, tables),
        _propose_compounds(names, tables),
        _propose_splits(names, tables),
        _propose_ignores(counts),
    )
    aliases, compounds, splits, ignores = materialize_all(*rules)
    # Fuzzy matching is by far the most expensive rule, so run it only on names that no higher-priority rule matched.
    unmatched = names.join(aliases.union(compounds).union(splits), "drug", "left_anti")
    corrections = _build_proposals(
        find_nearest_aliases(unmatched, tables.compounds),
        "correct",
        F.col("compound_name"),
    )

    worklist = names
    ordered_proposals = (aliases, compounds, splits, corrections, ignores)
    for i, proposals in enumerate(ordered_proposals):
        worklist = worklist.join(proposals.toDF("drug", f"rule_{i}"), "drug", "left")
    first_match = F.coalesce(*(f"rule_{i}" for i in range(len(ordered_proposals))))
    action = F.coalesce(first_match["action"], F.lit("review"))
    triaged = worklist.select(
        "drug",
        "n_mentions",
        action.alias("action"),
        first_match["proposal"].alias("proposal"),
    )
    ranked = number_rows(
        materialize(triaged), [F.desc("n_mentions"), "drug"], "priority"
    )
    ranked = ranked.select("drug", "n_mentions", "priority", "action", "proposal")
    publish(spark, output_dir, {"worklist": partial(write_tsv, ranked)})
    return ranked


def _build_proposals(names: DataFrame, action: str, proposal: Column) -> DataFrame:
    return names.select(
        "drug",
        F.struct(F.lit(action).alias("action"), proposal.alias("proposal")).alias(
            "rule"
        ),
    )


def _propose_aliases(names: DataFrame, tables: Tables) -> DataFrame:
    matches = match_by_identifier(names, tables.compounds, tables.name_registry)
    best_matches = dedupe_keep_first(
        matches, ["drug"], [F.isnull("best_rank"), "best_rank", "compound_ord"]
    )
    return _build_proposals(best_matches, "add_alias", F.col("compound_name"))


def _propose_compounds(names: DataFrame, tables: Tables) -> DataFrame:
    identified = lookup_identifiers(names, tables.name_registry).filter(
        F.size("cids") > 0
    )
    return _build_proposals(identified, "add_compound", F.array_join("cids", ","))


def _propose_splits(names: DataFrame, tables: Tables) -> DataFrame:
    combinations = (
        resolve_ingredients(names, tables.compounds)
        .groupBy("drug")
        .agg(
            ((F.count("*") >= 2) & (F.min("n_owners") > 0)).alias("is_known"),
            ordered_join(F.col("compound_name"), ["pos"], LIST_SEPARATOR).alias(
                "compounds"
            ),
        )
    )
    return _build_proposals(
        combinations.filter("is_known"), "split", F.col("compounds")
    )


def _propose_ignores(counts: DataFrame) -> DataFrame:
    non_repurposing = counts.filter(
        ~F.col("trial_type").eqNullSafe(REPURPOSING)
    ).select("drug", "trial_type", "row_ord")
    return _build_proposals(
        dedupe_keep_first(non_repurposing, ["drug"]), "ignore", F.col("trial_type")
    )
