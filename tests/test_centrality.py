"""Tests that PageRank uses the same low-cost iterations regardless of item count."""

from collections import Counter
from itertools import permutations

import pytest

from tests.support import collect_as_dict, get_physical_plan, settings
from trialweave.operators import centrality


@pytest.mark.parametrize("passes", [0, 3])
def test_pagerank_exchanges_score_arrays_between_blocks_with_broadcast_disabled(
    spark, monkeypatch, passes
):
    groups = [{0, n, n * 7 % 50} for n in range(1, 80)]
    weights = Counter(pair for group in groups for pair in permutations(group, 2))
    weighted_degree = Counter(a for a, _ in weights.elements())
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(passes):
        prev_scores = scores
        scores = dict.fromkeys(weighted_degree, 0.15 / len(weighted_degree))
        for (a, b), weight in weights.items():
            scores[a] += 0.85 * prev_scores[b] * weight / weighted_degree[b]

    memberships = [
        (item, group_id, len(group))
        for group_id, group in enumerate(groups)
        for item in group
    ]
    monkeypatch.setattr(centrality, "BLOCK_LINKS", 12)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ranked_df = centrality.pagerank(
            spark.createDataFrame(memberships, "item long, group long, size long"),
            passes,
        )
        assert collect_as_dict(ranked_df, "item", "score") == pytest.approx(
            scores, rel=1e-9
        )
        assert "hashpartitioning(group" not in get_physical_plan(
            ranked_df
        ) and "_lane" not in get_physical_plan(ranked_df)
