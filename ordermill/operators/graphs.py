"""Find chain roots and connected components in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermill.operators.skew import lookup_join
from ordermill.sources.scratch import checkpointed


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root by following `node` -> `parent` edges. A node may have at most one parent.

    Returns `node`, `parent`, `origin` and `hops`; the last two are null if the path leads into a cycle. Uses pointer
    jumping, which doubles the distance covered in each iteration. An acyclic chain has nodes at every depth, so once
    an iteration resolves no new nodes, all remaining paths lead into cycles.
    """
    paths = checkpointed(
        edges.selectExpr(
            "node", "parent", "parent AS reached", "1L AS hops", "false AS finished"
        )
    )
    node_count = pending_count = paths.count()
    while pending_count:
        next_hops = paths.selectExpr(
            "node AS reached", "struct(reached, hops, finished) AS onward"
        )
        paths = checkpointed(
            lookup_join(
                paths, next_hops, ["reached"], ["node"], "left", at_most=node_count
            ).selectExpr(
                "node",
                "parent",
                "coalesce(onward.reached, reached) AS reached",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.finished, true) AS finished",
            )
        )
        previous_count = pending_count
        pending_count = paths.filter("NOT finished").count()
        if pending_count == previous_count:
            break
    root_exprs = [
        "if(finished, reached, NULL) AS origin",
        "if(finished, hops, NULL) AS hops",
    ]
    return paths.selectExpr("node", "parent", *root_exprs)


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of the undirected graph with edges `a` - `b`.

    Returns `node` and its component's `lowest` node and `size`, for each node with an edge to another node. Each
    iteration labels every node with its first-ranked neighbour (or itself) under a new random order, then contracts
    the graph by label (randomised contraction; Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020).
    """
    edges = _normalize_edges(edges)
    levels: list[tuple[DataFrame, int]] = []
    while edge_count := edges.count():
        # The first iteration ranks by node ID, which contracts a star centred on its lowest node in one step.
        rank = f"xxhash64({len(levels)}, choice)" if levels else "0"
        level_labels = checkpointed(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
            .groupBy("node")
            .agg(expr(f"min(struct({rank}, choice)).choice AS label"))
        )
        levels.append((level_labels, 2 * edge_count))
        endpoints = edges.selectExpr("a", "b", "explode(array(a, b)) AS node")
        edges = _normalize_edges(
            lookup_join(
                endpoints, level_labels, ["node"], ["a", "b"], at_most=2 * edge_count
            )
            .groupBy("a", "b")
            .agg(expr("min(label) AS low"), expr("max(label) AS high"))
            .selectExpr("low AS a", "high AS b")
        )
    if not levels:
        return edges.selectExpr("a AS node", "b AS lowest", "0L AS size")

    labels, max_label_rows = levels.pop()
    for level_labels, max_level_rows in reversed(levels):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        joined_df = lookup_join(
            level_labels,
            final_labels,
            ["label"],
            ["node"],
            "left",
            at_most=max_label_rows,
        )
        labels = joined_df.selectExpr("node", "coalesce(final, label) AS label")
        max_label_rows = max_level_rows
    labels = checkpointed(labels)
    components = labels.groupBy("label").agg(
        expr("min(node) AS lowest"), expr("count(*) AS size")
    )
    return lookup_join(
        labels, components, ["label"], ["node"], at_most=max_label_rows
    ).drop("label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return checkpointed(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
