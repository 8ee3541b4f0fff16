"""Extract conversations from reply trees by pointer jumping with iterative self-joins.

Each join doubles the distance from a message to a known ancestor, so a path of n messages takes
log n joins. These joins carry only ids, depths and scores; text is joined once, to the selected
paths.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lag,
    last,
    lit,
    nanvl,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from slipwatch.llm.staging import Scratch, materialize

_PATH_POSITION_COLUMNS = ("branch", "branch_score", "turn")


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top ``branches`` root-to-leaf paths of each tree.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    The result has ``tree_id``, ``branch`` (1-based rank), ``branch_score`` (mean path score),
    ``turn`` (0-based), ``role`` and ``text``. Ties are broken by longest path, then lowest leaf id.

    A message whose parent is null or missing is a root. Messages in a cycle and their descendants
    are excluded. Null scores count as 0, a null ``tree_id`` is a valid key, and a message with a
    null id cannot be a parent. Rows are deduplicated by tree and id, keeping the highest score.
    """
    parent_id = col("parent_id").cast(messages.schema["message_id"].dataType)
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    edge = struct(score.alias("score"), parent_id.alias("parent_id"))
    by_id = messages.groupBy("tree_id", "message_id")
    edges = by_id.agg(F.max(edge).alias("link")).select(
        "tree_id", "message_id", "link.*"
    )
    path_nodes = _select_path_nodes(edges, branches).select(
        _node_key("message_id").alias("node"), *_PATH_POSITION_COLUMNS
    )

    best_record = F.max(struct(edge.alias("link"), "role", "text")).alias("best")
    contents = messages.groupBy(_node_key("message_id").alias("node")).agg(best_record)
    return path_nodes.join(contents, "node").select(
        "node.tree_id", *_PATH_POSITION_COLUMNS, "best.role", "best.text"
    )


def build_paths_from_logs(turns: DataFrame) -> DataFrame:
    """Build paths from flat chat logs, with the same output columns as ``select_best_paths``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each conversation is a tree in which
    a turn's parent is the preceding turn, with nulls ordered last. All rows are kept, and rows with
    the same turn get the same path position.

    Each conversation is a single path, so text is shuffled only once, directly to its partition.
    """
    messages = turns.select(
        col("conv_id").alias("tree_id"), col("turn").alias("message_id"), "role", "text"
    )
    tree_window = Window.partitionBy("tree_id")
    turn_order = asc_nulls_last("message_id")
    parent_id = lag("message_id").over(tree_window.orderBy(turn_order))
    nodes = messages.select("tree_id", "message_id").distinct()
    path_nodes = _select_path_nodes(
        nodes.withColumns({"parent_id": parent_id, "score": lit(0.0)}), 1
    )

    # Sort each position row just before the messages of its turn, then forward-fill the position.
    positions = path_nodes.select(
        "tree_id", "message_id", struct(*_PATH_POSITION_COLUMNS).alias("place")
    )
    is_message = col("place").isNull()
    fill_window = tree_window.orderBy(turn_order, is_message).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        messages.unionByName(positions, allowMissingColumns=True)
        .withColumn("handed", last("place", ignorenulls=True).over(fill_window))
        .filter(is_message)
        .select("tree_id", "handed.*", "role", "text")
    )


def _select_path_nodes(edges: DataFrame, branches: int) -> DataFrame:
    """Return the ``tree_id``, ``message_id`` and position of each message on each top path."""
    with Scratch(edges.sparkSession) as scratch:
        levels = _build_ancestor_levels(
            _build_parent_level(scratch.store(edges)), scratch
        )
        path_nodes = _expand_ancestors(_select_best_leaves(levels, branches), levels)
        # Checkpoints are not compressed, so store each path as a single array of ids.
        sorted_nodes = sort_array(collect_list(struct("turn", "node.message_id")))
        by_path = path_nodes.groupBy("node.tree_id", "branch", "branch_score")
        paths = materialize(by_path.agg(sorted_nodes["message_id"].alias("ids")))
    return paths.select("*", posexplode("ids").alias("turn", "message_id")).drop("ids")


def _node_key(id_column: str) -> Column:
    """Build a null-safe composite join key. Null struct fields compare equal in joins."""
    return struct("tree_id", col(id_column).alias("message_id"))


def _build_parent_level(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its parent (``above``), initial ``length`` and ``total`` score."""
    nodes = edges.select(
        _node_key("message_id").alias("node"),
        when(col("parent_id").isNotNull(), _node_key("parent_id")).alias("parent"),
        lit(1).cast("bigint").alias("length"),
        col("score").alias("total"),
    )
    existing_keys = edges.select(_node_key("message_id").alias("above"))
    return nodes.join(existing_keys, col("parent") == col("above"), "left").drop(
        "parent"
    )


def _build_ancestor_levels(first_level: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Build binary lifting tables, where level k maps each node to its ancestor at distance 2^k.

    A node with no ancestor at one level is omitted from later levels. Both sides of each join are
    stored tables, which lets Spark split partitions skewed by an ancestor with many descendants.
    """
    levels = [scratch.store(first_level)]
    while True:
        n_nodes, n_unresolved = levels[-1].agg(count("*"), count("above")).first()
        # If no node has reached a root at this level, only cycles are left.
        if n_unresolved in (0, n_nodes):
            return levels
        unresolved = levels[-1].filter(col("above").isNotNull())
        ancestor_lookup = (
            _get_rooted_nodes(levels)
            .unionByName(unresolved)
            .select(struct("*").alias("next"))
        )
        next_level = unresolved.join(
            ancestor_lookup, col("above") == col("next.node")
        ).select(
            "node",
            (col("length") + col("next.length")).alias("length"),
            (col("total") + col("next.total")).alias("total"),
            "next.above",
        )
        levels.append(scratch.store(next_level))


def _get_rooted_nodes(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, levels).filter(col("above").isNull())


def _select_best_leaves(levels: list[DataFrame], branches: int) -> DataFrame:
    parents = (
        levels[0].filter(col("above").isNotNull()).select(col("above").alias("node"))
    )
    leaves = _get_rooted_nodes(levels).join(parents.distinct(), "node", "left_anti")
    scored = leaves.withColumn("branch_score", col("total") / col("length"))
    rank_window = Window.partitionBy("node.tree_id").orderBy(
        desc("branch_score"), desc("length"), asc_nulls_last("node.message_id")
    )
    ranked = scored.withColumn("branch", row_number().over(rank_window))
    top_leaves = ranked.filter(col("branch") <= branches)
    return top_leaves.select(
        "branch", "branch_score", "node", (col("length") - 1).alias("turn")
    )


def _expand_ancestors(path_nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand leaves into full paths by adding all of their ancestors.

    Every distance is a unique sum of distinct powers of two, so each ancestor is added once.
    """
    for power, level in reversed(list(enumerate(levels[:-1]))):
        jumps = level.filter(col("above").isNotNull()).select("node", "above")
        current = struct("node", "turn")
        ancestor = struct(
            col("above").alias("node"), (col("turn") - 2**power).alias("turn")
        )
        expanded = when(col("above").isNull(), array(current)).otherwise(
            array(current, ancestor)
        )
        path_nodes = path_nodes.join(jumps, "node", "left").select(
            "branch", "branch_score", inline(expanded)
        )
    return path_nodes
