"""Fuzzy-match misspelt names to catalog compounds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialweave.functions.text import combination_key, digits_of
from trialweave.operators import learning
from trialweave.operators.aliases import get_valid_aliases, find_unresolved_names
from trialweave.operators.cleaning import count_spellings
from trialweave.operators.dedupe import dedupe_keep_first
from trialweave.operators.learning import threshold_tokens, indicator_tokens
from trialweave.operators.similarity import find_edit_neighbours, jaccard, trigrams
from trialweave.operators.skew import skew_join
from trialweave.plans.learning.labels import HOLD_OUT_EVERY, report_evaluation
from trialweave.sources.tables import Tables
from trialweave.workspace import checkpoint, materialize_all


def learn_name_matcher(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a misspelling model on past corrections, and match unresolved names to catalog compounds.

    A name's candidates are the catalog spellings within two edits of it. Corrections provide positive examples,
    and distinct compounds with similar names provide negative ones. Rules whose wrong name has a length divisible
    by five are held out; holdout accuracy is published as ``evaluation`` in ``output_dir``. Returns the best
    ``compound_name`` for each unresolved or held-out ``drug``, with a ``confidence`` that is 0 if it has no candidates.
    """
    tables = Tables(spark, data_dir)
    names, spelling_lookup = materialize_all(
        _prepare_names(tables), _map_spellings_to_compounds(tables.compounds)
    )
    to_predict = names.filter("asked")
    training_names = names.filter(F.col("answer").isNotNull() & ~F.col("held_out"))
    training_names = training_names.select(
        "name", "answer", (F.col("drug") == F.col("answer")).alias("catalogued")
    )

    # Candidates can far outnumber the names, so aggregate or rank them as they are generated, without materializing.
    is_true_match = F.lower("compound_name") == F.lower("answer")
    is_self_match = is_true_match & F.col("catalogued")
    training = learning.compress_training_set(
        _candidates(training_names, spelling_lookup)
        .filter(~is_self_match)
        .withColumn("label", is_true_match)
    )
    candidates = _candidates(to_predict.select("name").distinct(), spelling_lookup)
    scored = learning.score(training, candidates, penalty=0.001, weight_col="weight")

    ranking = [-F.col("score"), "by_alias", "compound_name"]
    best_candidates = dedupe_keep_first(
        scored.select("name", "score", "by_alias", "compound_name"), ["name"], ranking
    )
    matches = checkpoint(
        skew_join(to_predict, best_candidates, "name", "left").fillna({"score": 0.0})
    )
    held_out = matches.filter("held_out").withColumnsRenamed(
        {"answer": "label", "compound_name": "predicted"}
    )
    report_evaluation(learning.accuracy(held_out), output_dir)
    return matches.select(
        "drug", "held_out", "compound_name", F.col("score").alias("confidence")
    )


def _prepare_names(tables: Tables) -> DataFrame:
    """Return each ``drug`` to match or train on, with its normalized ``name`` and any known label as ``answer``.

    ``held_out`` flags evaluation rows, and ``asked`` flags rows that need a prediction.
    """
    catalog_names = tables.compounds.select(
        F.col("compound_name").alias("drug")
    ).distinct()
    rules = tables.corrections.select(
        F.col("wrong_name").alias("drug"), F.col("right_name").alias("answer")
    )
    examples = skew_join(
        rules.join(catalog_names, "drug", "left_anti"),
        catalog_names.toDF("answer"),
        "answer",
        "left_semi",
    )
    examples = examples.withColumn("held_out", F.length("drug") % HOLD_OUT_EVERY == 0)
    labelled = examples.unionByName(
        catalog_names.withColumns({"answer": F.col("drug"), "held_out": F.lit(False)})
    )

    unresolved = find_unresolved_names(
        count_spellings(tables.trials, tables.corrections), tables.compounds
    )
    names = labelled.join(unresolved, "drug", "full").fillna({"held_out": False})
    needs_prediction = F.col("held_out") | F.col("n_mentions").isNotNull()
    return names.withColumns(
        {"name": combination_key("drug"), "asked": needs_prediction}
    ).drop("n_mentions")


def _map_spellings_to_compounds(compounds: DataFrame) -> DataFrame:
    """Map each normalized catalog spelling, ``match``, to a single ``compound_name``.

    If compounds share a spelling, prefer a primary name over an alias, then mixed case, then the first in sort order.
    """
    name = F.col("compound_name")
    spellings = get_valid_aliases(compounds).select(
        combination_key("spelling").alias("match"),
        name,
        (F.col("spelling") != name).alias("by_alias"),
    )
    is_single_case = (name == F.upper(name)) | (name == F.lower(name))
    return dedupe_keep_first(spellings, ["match"], ["by_alias", is_single_case, name])


def _candidates(names: DataFrame, spelling_lookup: DataFrame) -> DataFrame:
    """Pair each row of ``names`` with every catalog spelling close to its ``name``, and add feature ``tokens``."""
    return find_edit_neighbours(names, spelling_lookup).withColumn(
        "tokens", _difference_tokens()
    )


def _difference_tokens() -> Column:
    """Build feature tokens for how ``name`` differs from ``match``. Sorting the letters cancels out transpositions."""
    sorted_letters = [
        F.array_join(F.sort_array(F.split(side, "")), "") for side in ("name", "match")
    ]
    mismatch_flags = {
        "first letter": F.left("name", F.lit(1)) != F.left("match", F.lit(1)),
        "ending": F.right("name", F.lit(3)) != F.right("match", F.lit(3)),
    }
    return F.concat(
        indicator_tokens(mismatch_flags),
        threshold_tokens("edits", F.col("distance"), [1, 2]),
        threshold_tokens("letter_edits", F.levenshtein(*sorted_letters), [1, 2, 3, 4]),
        threshold_tokens(
            "digit_edits",
            F.levenshtein(digits_of("name"), digits_of("match")),
            [1, 2, 3],
        ),
        threshold_tokens("growth", F.length("name") - F.length("match"), [-1, 0, 1, 2]),
        threshold_tokens("length", F.length("name"), [5, 8, 11, 14, 18]),
        threshold_tokens(
            "overlap",
            jaccard(trigrams("name"), trigrams("match")),
            [0.2, 0.35, 0.5, 0.65],
        ),
    )
