"""Root-to-leaf path selection in reply trees, using only DataFrame operations."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialweave.operators.ordering import top_per_group
from trialweave.operators.skew import skew_join
from trialweave.workspace import materialize


def select_best_branches(messages: DataFrame, per_conversation: int = 1) -> DataFrame:
    """Return the turns on up to ``per_conversation`` top-ranked root-to-leaf paths in each conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``. The result has
    ``conv_id``, the path's 1-based rank as ``branch``, its ``branch_score``, and each message's 0-based ``position``,
    ``role`` and ``text``. Paths are ranked by mean score, with ties broken by longest path, then lowest leaf id.

    A message with a null or missing parent is a root. Messages in a reply cycle and their descendants have no root
    and are excluded. Null scores are treated as 0. Rows are deduplicated on ``conv_id`` and ``message_id`` (null-safe),
    keeping the highest score. Other columns are ignored, and empty input returns no rows.

    Uses pointer doubling, so a tree of depth d takes log d self-joins. Each pass shuffles only ids and sums, and only
    for threads deep enough to need it. Messages with many replies are handled with a skew join, and texts are joined
    only to the selected paths.
    """
    parent_id = F.col("parent_id").cast(messages.schema["message_id"].dataType)
    parent = F.when(
        parent_id.isNotNull(), F.struct("conv_id", parent_id.alias("message_id"))
    )
    versions = messages.select(
        F.struct("conv_id", "message_id").alias("node"),
        F.coalesce(
            F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("total"),
        parent.alias("above"),
        "role",
        "text",
    )

    def deduplicate_messages(*columns: str) -> DataFrame:
        best = F.max(F.struct("total", "above", *columns)).alias("best")
        return versions.groupBy("node").agg(best).select("node", "best.*")

    path_nodes = _select_best_paths(
        _promote_orphans_to_roots(materialize(deduplicate_messages())), per_conversation
    )
    turns = path_nodes.join(deduplicate_messages("role", "text"), "node")
    return turns.select(
        "node.conv_id", "branch", "branch_score", "position", "role", "text"
    )


def build_transcript_branches(turns: DataFrame) -> DataFrame:
    """Build the ``select_best_branches`` output from flat transcripts (``conv_id``, ``turn``, ``role``, ``text``).

    Each turn's parent is the previous turn in its conversation (nulls last), and the resulting path determines the
    order. All rows are preserved: rows with the same turn, including duplicates, are ordered by role and then text,
    with nulls last. Texts are shuffled only once, to co-locate them with their path. Other columns are ignored, and
    empty input returns no rows.
    """
    node = F.struct("conv_id", F.col("turn").alias("message_id"))
    parent = F.lag(node).over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"))
    )
    edges = (
        turns.select("conv_id", "turn")
        .distinct()
        .select(node.alias("node"), parent.alias("above"))
    )
    path_nodes = _select_best_paths(
        materialize(edges.withColumn("total", F.lit(0.0))), 1
    )

    steps = path_nodes.select(
        "node.*", F.struct("branch", "branch_score", "position").alias("step")
    )
    messages = turns.select(
        "conv_id", F.col("turn").alias("message_id"), "role", "text"
    )
    combined = steps.unionByName(messages, allowMissingColumns=True).repartition(
        "conv_id"
    )
    message_step = F.first("step", ignorenulls=True).over(
        Window.partitionBy("conv_id", "message_id")
    )
    path_messages = combined.withColumn("path", message_step).filter(
        "step IS NULL AND path IS NOT NULL"
    )
    path_window = Window.partitionBy("conv_id").orderBy(
        "path.position", *map(F.asc_nulls_last, ("role", "text"))
    )
    position = (F.row_number().over(path_window) - 1).cast("long").alias("position")
    return path_messages.select(
        "conv_id", "path.branch", "path.branch_score", position, "role", "text"
    )


def _promote_orphans_to_roots(edges: DataFrame) -> DataFrame:
    """Return a materialized copy of ``edges`` with ``above`` set to null where the parent node does not exist."""
    is_reply = F.col("above").isNotNull()
    existing = edges.select(F.col("node").alias("above"), F.lit(True).alias("exists"))
    replies = skew_join(edges.filter(is_reply), existing, "above", "left")
    replies = replies.withColumn("above", F.when(F.col("exists"), F.col("above"))).drop(
        "exists"
    )
    return materialize(replies.unionByName(edges.filter(~is_reply)))


def _select_best_paths(edges: DataFrame, per_conversation: int) -> DataFrame:
    """Return each ``node`` on the best paths, given materialized node scores (``total``) and parents (``above``)."""
    root_paths, jump_tables = _compute_root_paths(edges)
    parents = edges.select(F.col("above").alias("node")).dropna().distinct()
    return _expand_leaf_paths(
        materialize(
            _rank_leaves(
                root_paths.join(parents, "node", "left_anti"), per_conversation
            )
        ),
        jump_tables,
    )


def _compute_root_paths(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's root path ``length`` and ``total`` score, and a table of 2 ** j-th ancestors per level j."""
    is_pending = F.col("above").isNotNull()
    columns = ("node", "above", "length", "total")
    level = edges.withColumn("length", F.lit(1).cast("long"))
    lookup = level
    resolved = [level.filter(~is_pending)]
    jump_tables = []
    prev_n_pending = None
    # Depths are contiguous, so if a pass resolves no nodes, the remaining nodes cannot reach a root.
    while (n_pending := level.filter(is_pending).count()) not in (0, prev_n_pending):
        jump_tables.append(level.filter(is_pending))
        next_hops = lookup.select(
            F.struct("above", "length", "total").alias("next"),
            F.col("node").alias("above"),
        )
        sums = (
            (F.col(name) + F.col("next")[name]).alias(name)
            for name in ("length", "total")
        )
        resolved_target = F.when(
            F.col("next.above").isNull(),
            F.col("next").withField("node", F.col("above")),
        )
        joined = skew_join(jump_tables[-1], next_hops, "above")
        doubled = materialize(
            joined.select("node", "next.above", *sums, resolved_target.alias("landing"))
        )
        level = doubled.select(*columns)
        prev_n_pending = n_pending
        resolved.append(level.filter(~is_pending))
        # Longer jumps end at the targets of shorter ones, so prune resolved nodes that were not a jump target.
        lookup = level.unionByName(
            doubled.filter(~is_pending).select("landing.*").distinct()
        )
    return reduce(DataFrame.unionByName, resolved), jump_tables


def _rank_leaves(leaves: DataFrame, per_conversation: int) -> DataFrame:
    scored = leaves.select(
        "node",
        "node.conv_id",
        (F.col("total") / F.col("length")).alias("branch_score"),
        (F.col("length") - 1).alias("position"),
    )
    order = [F.desc("branch_score"), F.desc("position"), F.col("node")]
    return top_per_group(scored, ["conv_id"], order, per_conversation, "branch").drop(
        "conv_id"
    )


def _expand_leaf_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its full path using binary lifting.

    Every distance is a unique sum of distinct powers of two, so each ancestor is visited exactly once.
    """
    path_nodes = leaves.filter(F.lit(False))
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        # Add each leaf at the level of the longest jump that fits within its depth.
        path_nodes = path_nodes.unionByName(
            leaves.filter(F.shiftright("position", level) == 1)
        )
        ancestor = F.struct(
            F.col("above").alias("node"),
            (F.col("position") - 2**level).alias("position"),
        )
        node_and_ancestor = F.inline(F.array(F.struct("node", "position"), ancestor))
        joined = path_nodes.join(jump_table.select("node", "above"), "node", "left")
        path_nodes = joined.select("branch", "branch_score", node_and_ancestor).filter(
            "position >= 0"
        )
    return path_nodes.unionByName(leaves.filter("position = 0"))
