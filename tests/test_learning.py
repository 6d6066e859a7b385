"""Evaluate models on held-out rows and check for label leakage. Drug names are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import islice, permutations, product

import pytest
from pyspark.sql import functions as F

from tests.support import (
    measure_io_bytes,
    collect_as_dict,
    published,
    rows,
    utc,
    write_tables,
)
from trialweave.functions.text import strip
from trialweave.operators import learning
from trialweave.operators.aliases import link_mentions
from trialweave.plans.learning import clustering, labels, matching, partners
from trialweave.sources.tables import Tables

SUFFIXES = {"Biologic": "mab", "Small molecule": "vir", "Immunisation": " vaccine"}


@pytest.fixture
def chance():
    return random.Random(11)


def random_stem(rng):
    syllables = (
        rng.choice("bdfgklmnprstz") + rng.choice("aeiou")
        for _ in range(rng.randrange(4, 7))
    )
    return "".join(syllables).title()


def evaluation(spark, output_dir):
    return spark.read.parquet(f"{published(output_dir)}/evaluation").first()


@pytest.mark.parametrize(
    ("job", "table", "text", "label", "predicted"),
    [
        (labels.predict_trial_type, "trials", "drugs", "trial_type", "predicted_type"),
        (
            labels.predict_ignore_reason,
            "ignored_names",
            "drug",
            "reason",
            "predicted_reason",
        ),
    ],
    ids=["trial type", "ignore reason"],
)
def test_classifiers_beat_majority_class_baseline(
    spark, tmp_path, chance, job, table, text, label, predicted
):
    classes = chance.choices(list(SUFFIXES), k=600)
    records = [
        {text: random_stem(chance) + SUFFIXES[cls], label: cls} for cls in classes
    ] + [{text: ""}, {text: "Newmab"}, {}]
    result = job(
        spark, write_tables(tmp_path / "a", **{table: records}), tmp_path / "out"
    )
    predictions = collect_as_dict(result, "row_ord", predicted)
    accuracy = (
        sum(
            predictions[row_ord] == classes[row_ord - 1] for row_ord in range(5, 601, 5)
        )
        / 120
    )
    metrics = evaluation(spark, tmp_path / "out")
    assert (
        accuracy > 0.95
        and predictions[602] == "Biologic"
        and set(predictions.values()) == set(SUFFIXES)
    )
    assert (metrics.n_held_out, metrics.accuracy) == (
        120,
        accuracy,
    ) and metrics.baseline_accuracy < 0.5

    for record in records[4:600:5]:
        record[label] = "Biologic"
    assert rows(job(spark, write_tables(tmp_path / "b", **{table: records}))) == rows(
        result
    )


def test_trial_type_classifier_uses_later_drugs_and_learns_rare_class(
    spark, tmp_path, chance
):
    classes = chance.choices(list(SUFFIXES), k=20_000) + ["Rare"] * 15
    suffixes = {**SUFFIXES, "Rare": " phage"}
    trials = [
        {
            "title": "A study",
            "drugs": f"Placebo, {random_stem(chance)}{suffixes[cls]}",
            "trial_type": cls,
        }
        for cls in classes
    ]
    result = labels.predict_trial_type(spark, write_tables(tmp_path, trials=trials))
    predictions = collect_as_dict(result, "row_ord", "predicted_type")
    assert sum(
        cls == classes[row_ord - 1] for row_ord, cls in predictions.items()
    ) > 0.98 * len(predictions)
    assert [predictions[row_ord] for row_ord in (20_005, 20_010, 20_015)] == [
        "Rare"
    ] * 3


def test_common_tokens_skip_shuffle_without_changing_predictions(
    spark, monkeypatch, chance
):
    def sample_tokens():
        return [*chance.sample("abcdef", 3), f"rare{chance.randrange(200)}"]

    examples = [
        (row_ord, chance.choice("xyz"), sample_tokens()) for row_ord in range(600)
    ]
    df = spark.createDataFrame(
        examples, "row_ord long, label string, tokens array<string>"
    )
    shuffled_row_counts = []
    original_join = learning.fanned_out_join

    def join_spy(left_df, *args):
        shuffled_row_counts.append(left_df.count())
        return original_join(left_df, *args)

    def predict(common_weights):
        monkeypatch.setattr(learning, "COMMON_WEIGHTS", common_weights)
        return rows(
            learning.classify(df.filter("row_ord >= 100"), df.filter("row_ord < 100"))
        )

    monkeypatch.setattr(learning, "fanned_out_join", join_spy)
    assert predict(0) == predict(6 * 3) == predict(1_000)
    assert shuffled_row_counts[:2] == [400, 100]


def test_ignore_reason_classifier_uses_all_name_parts(spark, tmp_path, chance):
    formats = {
        "Start": "Hydro{}-acid",
        "After a hyphen": "{}-serum",
        "After a slash": "{}/plasma",
        "Other": "{}-acid",
    }
    reasons = chance.choices(list(formats), k=800)
    names = [
        {"drug": formats[reason].format(random_stem(chance)), "reason": reason}
        for reason in reasons
    ]
    labels.predict_ignore_reason(
        spark, write_tables(tmp_path / "in", ignored_names=names), tmp_path
    )
    assert evaluation(spark, tmp_path).accuracy > 0.9


def test_strong_binders_score_higher_than_weak_binders(spark, tmp_path, chance):
    log_affinities = [chance.uniform(0, 4) for _ in range(500)]
    compounds = [
        {
            "compound_name": "c",
            "affinity_nm": f"{10**power:,.1f}",
            "promising": "YN"[power + chance.gauss(0, 0.5) > 2],
        }
        for power in log_affinities
    ] + [{"compound_name": "odd", "affinity_nm": "n.d.", "promising": "maybe"}]
    result = labels.score_promising_compounds(
        spark, write_tables(tmp_path / "a", compounds=compounds), tmp_path / "out"
    )
    scores = collect_as_dict(result, "row_ord", "score")
    pos, neg = (
        [scores[n] for n in range(5, 501, 5) if compounds[n - 1]["promising"] == flag]
        for flag in "YN"
    )
    auc = sum((a > b) + (a == b) / 2 for a in pos for b in neg) / (len(pos) * len(neg))
    assert (
        auc > 0.9
        and all(0 <= score <= 1 for score in scores.values())
        and 501 in scores
    )
    assert evaluation(spark, tmp_path / "out").auc == pytest.approx(auc)

    for compound in compounds[4:500:5]:
        compound["promising"] = "Y"
    relabelled_dir = write_tables(tmp_path / "b", compounds=compounds)
    assert rows(labels.score_promising_compounds(spark, relabelled_dir)) == rows(result)


def test_name_matcher_maps_misspellings_to_compounds(spark, tmp_path, chance):
    def add_typo(name):
        i = chance.randrange(1, len(name) - 2)
        return (
            name[:i]
            + chance.choice([name[i + 1] + name[i], name[i], "x" + name[i + 1]])
            + name[i + 2 :]
        )

    catalog = [random_stem(chance) + "vir" for _ in range(300)]
    rules = {add_typo(name): name for name in catalog}
    tables = {
        "compounds": [{"compound_name": name} for name in catalog],
        "trials": [{"drugs": f"{catalog[0]}e, Unrelated, {catalog[1]},"}],
    }
    result = matching.learn_name_matcher(
        spark,
        write_tables(tmp_path / "a", corrections=rules.items(), **tables),
        tmp_path,
    )
    matches = collect_as_dict(result, "drug", "compound_name")
    held_out = [misspelling for misspelling in rules if len(misspelling) % 5 == 0]
    assert matches.keys() == {*held_out, f"{catalog[0]}e", "Unrelated", ""}
    assert (matches[f"{catalog[0]}e"], matches["Unrelated"]) == (catalog[0], None)
    accuracy = sum(matches[name] == rules[name] for name in held_out) / len(held_out)
    assert evaluation(spark, tmp_path).accuracy == accuracy > 0.95

    rules |= dict.fromkeys(held_out, catalog[5])
    relabelled_dir = write_tables(tmp_path / "b", corrections=rules.items(), **tables)
    assert rows(matching.learn_name_matcher(spark, relabelled_dir)) == rows(result)


def test_name_matcher_io_stays_bounded_for_similar_names(spark, tmp_path, chance):
    def measure_matcher_io(subdir, stems):
        data_dir = write_tables(
            tmp_path / subdir,
            compounds=[{"compound_name": "".join(letters)} for letters in stems[::2]],
            trials=[{"drugs": "".join(letters)} for letters in stems[1::2]],
        )
        return measure_io_bytes(
            spark, lambda: matching.learn_name_matcher(spark, data_dir).collect()
        )

    alphabet = "abcdefghijklmnopqrstuvwxyz"
    similar_stems = [("nove", *suffix) for suffix in product(alphabet, repeat=2)]
    dissimilar_stems = [chance.choices(alphabet, k=6) for _ in similar_stems]
    assert (
        0
        < measure_matcher_io("crowded", similar_stems)
        < 1.5 * measure_matcher_io("distant", dissimilar_stems)
    )


def test_compressed_training_set_gives_same_scores_as_full_set(spark):
    id_col = F.col("id")
    tokens = learning.indicator_tokens(
        {f"by {divisor}": id_col % divisor == 0 for divisor in (2, 3, 5)}
    )
    training = spark.range(60_000).select(
        tokens.alias("tokens"), (id_col % 6 * (id_col % 7) < 2).alias("label")
    )
    token_sets = training.select("tokens").distinct()
    assert rows(learning.compress_training_set(training)) == rows(
        training.withColumn("weight", F.lit(1.0))
    )

    compressed = learning.compress_training_set(training, max_rows=5_000)
    assert compressed.count() <= 5_000 + 2 * token_sets.count()
    totals = compressed.groupBy("tokens", "label").agg(F.round(F.sum("weight"), 6))
    assert rows(totals) == rows(training.groupBy("tokens", "label").count())
    expected = dict(list(rows(learning.score(training, token_sets, 0.001))))
    actual = dict(
        list(rows(learning.score(compressed, token_sets, 0.001, weight_col="weight")))
    )
    assert actual == pytest.approx(expected, abs=1.1 * 10**-learning.SCORE_DIGITS)


def test_clusters_name_variants_by_substance(spark, tmp_path):
    long_prefix = "Azithromycin/hydroxychloroquine"
    expected = {
        ("Novelinamab", None): {
            "Novelinamab",
            "NOVELINAMAB ",
            "Novleinamab",
            "Novelinamab 200 mg",
            "Novelinamab (inhaled)",
            "Brandex®",
            "NV-101",
        },
        ("NV-102", None): {"NV-102"},
        ("Otheravir/novelinamab", None): {
            "Otheravir/novelinamab",
            "Novelinamab / Otheravir",
        },
        ("Catalogvir", "Catalogavir"): {
            "Catalogvir",
            "Catalogavir-lipid complex",
            "Tradenamex spray",
        },
        ("", None): {""},
        **{
            (name, None): {name}
            for name in ("Vitamin C", "Vitamin D", "Otheravir/abc", "Otheravir/abd")
        },
        **{
            (name, None): {name}
            for name in (f"{long_prefix}/oseltamivir", f"{long_prefix}/tocilizumab")
        },
        (f"{long_prefix}/zinc acetate", None): {
            f"{long_prefix}/zinc acetate",
            f"{long_prefix}/zinc acettate",
        },
    }
    data_dir = write_tables(
        tmp_path,
        trials=[
            {"drugs": name}
            for name in ("Novelinamab, Hidden", *set().union(*expected.values()))
        ],
        compounds=[{"compound_name": "Catalogavir", "clinical_name": "Tradenamex"}],
        ignored_names=[{"drug": "Hidden"}, {}],
        name_registry=[
            ("novelinamab", "1", 1),
            ("BRANDEX®", "1", 1),
            ("nv-101", "01", 1),
            ("nv-102", "2", 1),
        ],
    )
    clusters = defaultdict(set)
    for row in clustering.cluster_missing_names(spark, data_dir).collect():
        clusters[row.cluster_name, row.compound_name].add(row.drug)
    assert clusters == expected


def test_recommends_held_out_combinations(spark, tmp_path):
    families = [[f"Drug{family}{member}" for member in "abcd"] for family in range(12)]
    known_pairs = [
        (family[i], family[j])
        for family in families
        for i, j in [(0, 1), (1, 2), (2, 3), (0, 2), (1, 3)]
    ]
    compounds = [
        {"compound_name": name, "human_target": f"T{n}"}
        for n, family in enumerate(families)
        for name in family
    ]
    trials = [
        {"raw_id": f"{pair}{repeat}", "drugs": ", ".join(pair)}
        for pair in known_pairs
        for repeat in range(2)
    ]
    data_dir = write_tables(
        tmp_path, trials=trials, compounds=[*compounds, {"compound_name": "Newcomer"}]
    )
    result = partners.recommend_drug_partners(spark, data_dir, top=3).collect()
    best = {row.compound_name: row for row in result if row.place == 1}
    assert len(result) == 3 * 49
    assert not {
        frozenset((row.compound_name, row.partner_name)) for row in result
    } & set(map(frozenset, known_pairs))
    assert all(
        (best[first].partner_name, best[first].basis != "popularity") == (last, True)
        for first, *_, last in families
    )
    assert best["Newcomer"].basis == "popularity"


def test_recommender_deduplicates_name_variants_and_ignores_non_predictive_features(
    spark, tmp_path
):
    # Early trials repeat pairs that share a target; all later trials pair the popular drug with a new partner.
    families = [[f"Drug{family}{member}" for member in "abc"] for family in range(10)]
    compounds = [
        {"compound_name": name, "human_target": f"T{n}"}
        for n, names in enumerate(families)
        for name in names
    ]
    compounds += [
        {"compound_name": name} for name in ("Popular", "popular", " Popular")
    ]
    trials = [
        {
            "raw_id": f"{a}{i}",
            "drugs": f"{a}, {partner}",
            "posted_at": utc(f"{year}-01-01"),
        }
        for a, b, _ in families
        for i, (partner, year) in enumerate([(b, 2020), (b, 2020), ("POPULAR", 2021)])
    ]
    data_dir = write_tables(tmp_path, trials=trials, compounds=compounds)
    result = partners.recommend_drug_partners(spark, data_dir).collect()
    pairs = [
        (row.compound_name.strip().lower(), row.partner_name.strip().lower())
        for row in result
    ]
    assert len(set(pairs)) == len(pairs) == 5 * 31 and all(
        name != partner for name, partner in pairs
    )
    assert {
        row.partner_name
        for row in result
        if row.place == 1 and row.compound_name[-1] in "bc"
    } == {"Popular"}


def test_recommender_is_no_worse_than_popularity_baseline_in_backtest(
    spark, sample_data, tmp_path
):
    tables = Tables(spark, sample_data / "sf0.1")
    cutoff = tables.trials.agg(F.percentile(F.unix_seconds("posted_at"), 0.75)).first()[
        0
    ]
    training = tables.trials.filter(F.unix_seconds("posted_at") <= cutoff)
    for name, df in {
        "trials": training,
        "compounds": tables.compounds,
        "corrections": tables.corrections,
    }.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    def collect_combinations(trials):
        links = link_mentions(trials, tables.compounds, tables.corrections)
        groups = (
            links.groupBy("trial_id")
            .agg(F.collect_set(F.lower(strip("compound_name"))))
            .collect()
        )
        return [names for _, names in groups if len(names) > 1]

    known_combinations = collect_combinations(training)
    known_pairs = {
        pair for names in known_combinations for pair in permutations(names, 2)
    }
    new_pairs = {
        pair
        for names in collect_combinations(tables.trials)
        for pair in permutations(names, 2)
    } - known_pairs
    result = partners.recommend_drug_partners(spark, str(tmp_path))
    recommended = set(
        rows(
            result,
            *(F.lower(strip(name)) for name in ("compound_name", "partner_name")),
        )
    )
    counts = Counter(name for names in known_combinations for name in names)
    ranking = sorted(counts, key=lambda name: (-counts[name], name))
    baseline = {
        (name, partner)
        for name in {name for name, _ in recommended}
        for partner in islice(
            (
                other
                for other in ranking
                if other != name and (name, other) not in known_pairs
            ),
            5,
        )
    }
    assert not recommended & known_pairs
    # Allow for sampling noise: with n hits unique to either method, the difference varies by about sqrt(n).
    gained = len((recommended - baseline) & new_pairs)
    lost = len((baseline - recommended) & new_pairs)
    assert gained >= lost - (gained + lost) ** 0.5
    assert len(recommended & new_pairs) >= 0.99 * len(baseline & new_pairs) > 0
