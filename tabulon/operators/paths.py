"""Shortest paths on a sparse adjacency matrix: each row `(i, j, v)` is an edge from i to j with weight v."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    size,
    struct,
    try_add,
    when,
)

from tabulon.operators.rows import union_all
from tabulon.operators.skew import pinned, skew_join
from tabulon.sources.scratch import LoopState, materialize, materialize_with_metrics


def _build_chain_shortcuts(graph: DataFrame) -> list[DataFrame]:
    """Build shortcuts `(i, j, v, n_links)` spanning 2, 4, 8, ... edges along chains, using pointer jumping.

    In a one-way or bidirectional chain, a non-backtracking path has exactly one next hop (`onward`). Each round
    doubles such a path by appending the path that starts with that hop.
    """
    successors = materialize(
        graph.groupBy("i")
        .agg(
            count("*").alias("n"),
            array_distinct(array(F.min("j"), F.max("j"))).alias("exits"),
        )
        .filter(col("n") <= 2)
    )
    chain_edges = skew_join(
        skew_join(graph, successors, "i", "left_semi"),
        successors.withColumnRenamed("i", "j"),
        "j",
        "left",
    )
    candidate_hops = array_remove("exits", col("i"))
    next_hop = when(size(candidate_hops) == 1, candidate_hops[0]).alias("onward")
    initial_paths = chain_edges.select("i", col("j").alias("first"), "j", "v", next_hop)
    paths, metrics = materialize_with_metrics(initial_paths, n_open=count("onward"))
    # Only a path around a cycle can remain extendable once its length exceeds the number of extendable edges.
    shortcuts = []
    n_hops = 1
    max_hops = metrics["n_open"]
    while metrics["n_open"] and n_hops <= max_hops:
        extensions = paths.toDF("j", "way", "end", "further", "then")
        doubled_paths = skew_join(
            paths.filter(isnotnull("onward")), extensions, "j"
        ).filter("onward = way")
        doubled_paths = doubled_paths.select(
            "i", "first", "end", try_add("v", "further"), "then"
        ).toDF(*paths.columns)
        paths, metrics = materialize_with_metrics(doubled_paths, n_open=count("onward"))
        n_hops *= 2
        shortcuts.append(paths.select("i", "j", "v", lit(n_hops).alias("n_links")))
    return shortcuts


def shortest_paths(graph: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the shortest `distance` from each `node` that can reach one of `targets`, with ties broken by `n_hops`.

    Weights must be positive integers. Each iteration relaxes only the incoming edges of nodes that just improved.
    Shortcuts traverse a chain of n edges in about log n iterations; elsewhere each iteration advances one edge.
    """
    graph = materialize(graph.groupBy("i", "j").agg(F.min("v").alias("v")))
    edges = union_all(
        graph.withColumn("n_links", lit(1)), *_build_chain_shortcuts(graph)
    ).withColumnRenamed("j", "node")
    # A distance that overflows 64 bits is null. It sorts last, and fails the job if no shorter path is found.
    distance = try_add("distance", "v")
    candidate_cols = (
        "i",
        distance.isNull(),
        distance,
        col("n_hops") + col("n_links"),
        lit(True),
    )
    distances = targets.selectExpr(
        "node", "false AS too_far", "0L AS distance", "0 AS n_hops", "true AS improved"
    )
    best_path = F.min(struct(*distances.columns[1:])).alias("best")
    state = LoopState()
    metrics = {"improved": 1}
    with pinned(edges, "node") as join_edges:
        while metrics["improved"]:
            candidates = join_edges(distances.filter("improved")).select(
                *candidate_cols
            )
            merged_df = (
                distances.withColumn("improved", lit(False))
                .union(candidates)
                .groupBy("node")
                .agg(best_path)
            )
            distances, metrics = state.save(
                merged_df.select("node", "best.*"),
                improved=count_if("improved"),
                too_far=count_if("too_far"),
            )
    if metrics["too_far"]:
        raise OverflowError("a shortest distance does not fit in 64 bits")
    return distances.select("node", "distance", "n_hops")
