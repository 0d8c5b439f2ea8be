"""Graph algorithms on a sparse adjacency matrix: each row `(i, j, v)` is an edge from i to j with weight v."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    nvl2,
    when,
    zeroifnull,
)

from tabulon.operators.aggregates import count_by
from tabulon.operators.matrix import indices, transpose
from tabulon.operators.rows import union_all
from tabulon.operators.skew import HotKeys, find_hot_keys, skew_join
from tabulon.operators.vectors import CHECKPOINT_INTERVAL, linear_map
from tabulon.session import get_rows_per_task
from tabulon.sources.scratch import LoopState, materialize, materialize_with_metrics


def _to_undirected_edges(graph: DataFrame) -> DataFrame:
    """Return the distinct undirected edges as `(high, low)`, excluding self-loops."""
    pairs = graph.select(greatest("i", "j").alias("high"), least("i", "j").alias("low"))
    return pairs.filter(col("high") != col("low")).distinct()


def count_triangles(graph: DataFrame) -> DataFrame:
    """Return the `degree` and `n_triangles` of each `node` with a neighbour, ignoring direction and weight.

    Each edge is oriented towards its higher-degree endpoint. This bounds every out-degree by the square root
    of twice the edge count and leaves hubs with almost no outgoing edges. Each triangle is then found exactly
    once by intersecting two adjacency lists.
    """
    edges = materialize(_to_undirected_edges(graph))
    endpoints = edges.select(explode(array("high", "low")).alias("node"))
    hot_nodes = find_hot_keys(endpoints, "node")
    degrees = count_by(endpoints, ["node"], "degree")
    for endpoint in ("high", "low"):
        edges = skew_join(
            edges, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint, hot=hot_nodes
        )
    low_is_source = col("low_degree") <= col("high_degree")
    adjacency = materialize(
        edges.groupBy(
            when(low_is_source, col("low")).otherwise(col("high")).alias("first")
        ).agg(
            collect_list(when(low_is_source, col("high")).otherwise(col("low"))).alias(
                "after_first"
            )
        )
    )
    oriented_edges = adjacency.withColumn("second", explode("after_first"))
    triangles = skew_join(
        oriented_edges,
        adjacency.toDF("second", "after_second"),
        "second",
        hot=hot_nodes,
    ).select(
        "first",
        "second",
        explode(array_intersect("after_first", "after_second")).alias("third"),
    )
    triangle_nodes = triangles.select(
        explode(array("first", "second", "third")).alias("node")
    )
    return degrees.join(
        count_by(triangle_nodes, ["node"], "n_triangles"), "node", "left"
    ).fillna(0, "n_triangles")


def pagerank(graph: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank `score` of each `node` by running `iterations` steps from a uniform distribution.

    Weights must be positive. A dangling node distributes its score over all nodes. Teleport and dangling mass
    is held in one virtual node, whose transition probabilities are the mean of those of all nodes.
    Each iteration is then a single matrix-vector product, with no global aggregation in between.
    """
    graph = materialize(graph)
    out_weights = graph.groupBy("i").agg(
        F.sum(col("v").cast("double")).alias("outflow")
    )
    nodes, metrics = materialize_with_metrics(
        indices(graph, "i").join(out_weights, "i", "left"), n=count("*")
    )
    n_nodes = metrics["n"]
    if not n_nodes:
        return nodes.select(col("i").alias("node"), lit(0.0).alias("score"))
    # With n nodes, at least one of n + 1 candidate IDs is free for the virtual node.
    unused_ids = (
        graph.sparkSession.range(n_nodes + 1).toDF("i").join(nodes, "i", "left_anti")
    )
    virtual_node = lit(unused_ids.agg(F.min("i")).first()[0]).cast("long")

    transitions = union_all(
        skew_join(graph, nodes, "i").select(
            "i", "j", (damping * col("v") / col("outflow")).alias("v")
        ),
        nodes.select(
            "i",
            virtual_node.alias("j"),
            nvl2("outflow", lit(1 - damping), lit(1.0)).alias("v"),
        ),
    )
    virtual_transitions = (
        transitions.groupBy("j")
        .agg((F.sum("v") / n_nodes).alias("v"))
        .withColumn("i", virtual_node)
    )
    state = LoopState()
    scores, _ = state.save(
        graph.sparkSession.range(1).select(
            virtual_node.alias("index"), lit(1.0).alias("v")
        )
    )
    with linear_map(
        materialize(transpose(union_all(transitions, virtual_transitions)))
    ) as propagate:
        for remaining in reversed(range(iterations)):
            scores = propagate(scores)
            if remaining % CHECKPOINT_INTERVAL == 0:
                scores, _ = state.save(scores)
    virtual_score = scores.filter(col("index") == virtual_node).agg(F.sum("v")).scalar()
    return nodes.join(scores.withColumnRenamed("index", "i"), "i", "left").select(
        col("i").alias("node"),
        (zeroifnull("v") + virtual_score / n_nodes).alias("score"),
    )


def _with_parent(edges: DataFrame, endpoint: str, hot: HotKeys | None) -> DataFrame:
    """Add a `parent` column: the smallest lower-ID neighbour of each edge's `endpoint`, or null if it has none."""
    parents = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("parent")
    )
    return skew_join(edges, parents, endpoint, "left", hot)


def _large_star(edges: DataFrame, hot: HotKeys | None) -> DataFrame:
    """Reconnect each node's higher-ID neighbours to its parent."""
    return _with_parent(edges, "low", hot).select(
        "high",
        coalesce("parent", "low").alias("low"),
        isnotnull("parent").alias("moved"),
    )


def _small_star(edges: DataFrame, hot: HotKeys | None) -> DataFrame:
    """Reconnect each node's lower-ID neighbours, except the parent itself, to its parent."""
    is_rewired = col("low") != col("parent")
    return _with_parent(edges, "high", hot).select(
        when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
        col("parent").alias("low"),
        is_rewired.alias("moved"),
    )


def connected_components(graph: DataFrame) -> DataFrame:
    """Label each `node` with its `component` (the component's smallest node ID) and the `component_size`.

    Edges are rewired until every component is a star around its smallest node (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The edge count never grows, and a chain of n nodes converges in
    about log n iterations.
    """
    graph, state = materialize(graph), LoopState()
    edges, metrics = state.save(_to_undirected_edges(graph), n=count("*"))
    steps = cycle((_large_star, _small_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        hot_keys = (
            HotKeys() if metrics["n"] <= get_rows_per_task(graph.sparkSession) else None
        )
        rewired_edges = (
            next(steps)(edges, hot_keys)
            .groupBy("high", "low")
            .agg(bool_or("moved").alias("moved"))
        )
        edges, metrics = state.save(
            rewired_edges, n=count("*"), moved=count_if("moved")
        )
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1

    star_edges = edges.select(col("high").alias("node"), col("low").alias("component"))
    members = indices(graph, "node").join(star_edges, "node", "left")
    members = members.withColumn("component", coalesce("component", "node"))
    component_sizes = count_by(members, ["component"], "component_size")
    joined_df = skew_join(
        members,
        component_sizes,
        "component",
        hot=find_hot_keys(star_edges, "component"),
    )
    return joined_df.select("node", "component", "component_size")
