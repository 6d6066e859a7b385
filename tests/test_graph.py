"""Compare graph operators with brute-force results, using small chunks to exercise the distributed passes."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, collect_as_dict, rows, settings
from trialweave.operators import graph
from trialweave.plans.insights.networks import target_hops_to_trial
from trialweave.workspace import materialize


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        yield


def shortest_distances(start, neighbours):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.mark.parametrize(("kind", "chunk_rows"), [("long", 1), ("string", 40)])
def test_connected_components_on_chain_star_and_random_edges(spark, kind, chunk_rows):
    rng = random.Random(2)
    nodes = [
        number if kind == "long" else rng.choice("aé～💊") + str(number)
        for number in range(-50, 350)
    ]
    rng.shuffle(nodes)
    chain = nodes[:120]
    spokes = nodes[120:250]
    rest = nodes[250:]
    edges = [*zip(chain, chain[1:]), *((spokes[0], spoke) for spoke in spokes)]
    edges += [tuple(rng.choices(rest, k=2)) for _ in range(70)]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {node: min(shortest_distances(node, neighbours)) for node in neighbours}

    edges_df = spark.createDataFrame(
        [*edges, *edges[:5], (rest[0], None)], f"a {kind}, b {kind}"
    )
    result = graph.connected_components(edges_df, chunk_rows)
    assert rows(result) == to_multiset(
        *((node, root) for node, root in roots.items() if node != root)
    )


def test_resolve_chains_follows_long_chains_and_detects_cycles(spark):
    rng = random.Random(3)
    rules = {f"chain{n}": f"chain{n + 1}" for n in range(300)}
    rules |= {f"ring{n}": f"ring{(n + 1) % 37}" for n in range(37)}
    rules |= {
        f"any{n}": rng.choice([f"any{rng.randrange(120)}", "ring5", "chain7"])
        for n in range(100)
    }
    rules["self"] = "self"

    def resolve(name):
        for steps in range(1, len(rules) + 1):
            name = rules[name]
            if name not in rules:
                return name, steps, False
        return None, None, True

    result = graph.resolve_chains(
        spark.createDataFrame(list(rules.items()), "a string, b string"), "a", "b"
    )
    assert rows(result) == to_multiset(*((name, *resolve(name)) for name in rules))


@pytest.mark.parametrize("chunk_rows", [1, 1000])
def test_hops_and_nearest_source_match_breadth_first_search(spark, chunk_rows):
    rng = random.Random(4)
    keys = {
        node: [f"t{rng.randrange(70)}" for _ in range(rng.randrange(4))]
        for node in range(-20, 100)
    }
    keys |= {200 + step: [f"far{step}", f"far{step + 1}"] for step in range(7)}
    sources = {*rng.sample(range(-20, 100), 5), 200}
    neighbours = {
        node: {other for other in keys if set(keys[node]) & set(keys[other])}
        for node in keys
    }
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in shortest_distances(source, neighbours).items():
            candidates_by_node[node].append((hops, source))

    nodes = spark.createDataFrame(
        [(node, node in sources, keys[node]) for node in keys],
        "node long, is_source boolean, keys array<string>",
    )
    result = graph.find_nearest_sources(nodes, chunk_rows)
    assert rows(result) == to_multiset(
        *((node, *min(candidates)) for node, candidates in candidates_by_node.items())
    )


def test_hops_to_trial_follow_shared_targets(spark, awkward_dir):
    result = target_hops_to_trial(spark, awkward_dir).selectExpr(
        "row_ord", "array(hops, nearest_ord) AS way"
    )
    nearest_by_row = collect_as_dict(result, "row_ord", "way")
    assert [nearest_by_row[row_ord] for row_ord in (1, 7, 8, 9, 12)] == [
        [0, 1],
        [1, 6],
        [2, 6],
        [1, 1],
        [None, None],
    ]


def test_long_chain_in_large_graph_converges_in_few_passes(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        "trialweave.operators.graph.materialize",
        lambda df: materialized.append(df) or materialize(df),
    )
    node = F.col("id")
    # Nodes up to 500 form a chain from the source. All other nodes share a key with the source.
    keys = (
        F.when(node <= 500, F.array(node, node + 1))
        .otherwise(F.array(F.lit(0), -node))
        .cast("array<string>")
    )
    nodes = spark.range(300_000).select(
        node.alias("node"), (node == 0).alias("is_source"), keys.alias("keys")
    )
    has_expected_hops = F.col("hops") == F.when(
        F.col("node") <= 500, F.col("node")
    ).otherwise(1)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        assert (
            graph.find_nearest_sources(nodes).filter(has_expected_hops).count()
            == 300_000
        )
    assert len(materialized) < 10


def test_many_long_chains_converge_in_few_passes_without_partition_coalescing(
    spark, monkeypatch
):
    passes, original = [], graph._unsettled
    monkeypatch.setattr(
        graph,
        "_unsettled",
        lambda links, pass_no: passes.append(pass_no) or original(links, pass_no),
    )
    node = F.col("id")
    keys = F.array(
        *(F.concat_ws(" ", F.floor(node / 500), node % 500 + step) for step in (0, 1))
    )
    nodes = spark.range(20_000).select(
        node.alias("node"), (node % 500 == 0).alias("is_source"), keys.alias("keys")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            graph.find_nearest_sources(nodes).filter("hops = node % 500").count()
            == 20_000
        )
    assert len(passes) <= 8
