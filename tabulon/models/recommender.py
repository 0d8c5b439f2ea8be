"""Item-based collaborative filtering from user-item interactions."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    rint,
    sequence,
    struct,
    xxhash64,
)

from tabulon.operators.aggregates import count_by
from tabulon.operators.ordered import rank_all
from tabulon.operators.ranking import validate_k, top_k_per_group
from tabulon.operators.rows import union_all
from tabulon.operators.similarity import find_nearest_columns
from tabulon.operators.skew import HotKeys, find_hot_keys, skew_join
from tabulon.session import estimate_size_bounded_partitions, get_shuffle_partitions
from tabulon.sources.scratch import materialize

_POSITIONS_PER_BLOCK = 1000


def _best(scores: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(scores, ["i"], [desc("score"), "j"], k)


def _split_into_baskets(
    interactions: DataFrame, hot_users: HotKeys, basket_size: int
) -> DataFrame:
    """Hash each user's items into baskets of about `basket_size`. Return entries `(i, j, 1)` with `i` as the basket id."""
    with_counts = skew_join(
        interactions, count_by(interactions, ["i"]), "i", hot=hot_users
    )
    basket_id = xxhash64("i", pmod(xxhash64("i", "j"), ceil(col("n") / basket_size)))
    return with_counts.select(basket_id.alias("i"), "j", lit(1.0).alias("v"))


def _score_neighbour_items(
    interactions: DataFrame,
    hot_users: HotKeys,
    similarities: DataFrame,
    n_neighbours: int,
) -> DataFrame:
    """Score the unseen neighbours of each user's items. Seen items are excluded by giving them a weight of -inf."""
    # Round to integer millionths so that sums are exact and independent of aggregation order.
    weighted_neighbour = struct("other", rint(col("cosine") * 1e6).alias("weight"))
    seen_penalty = struct(col("j").alias("other"), lit(-math.inf).alias("weight"))
    neighbour_lists = similarities.groupBy("j").agg(
        collect_list(weighted_neighbour).alias("votes")
    )
    # An item's neighbour list is shuffled once per user of that item, so store it compactly as two flat arrays.
    neighbour_lists = neighbour_lists.select(
        "j", "votes.other", col("votes.weight").cast("array<int>").alias("weight")
    )
    n_partitions = estimate_size_bounded_partitions(
        interactions.sparkSession, hot_users.n_rows * n_neighbours
    )
    by_user = hot_users.gather(
        skew_join(interactions, neighbour_lists, "j"), "i", n_partitions
    )
    contributions = by_user.select(
        "i", inline(concat(arrays_zip("other", "weight"), array(seen_penalty)))
    )
    scores = contributions.groupBy("i", "other").agg(F.sum("weight").alias("score"))
    return scores.filter(col("score") > 0).withColumnRenamed("other", "j")


def _score_popular_items(
    users: DataFrame, interactions: DataFrame, k: int
) -> DataFrame:
    """Assign negative scores to the `n + k` most popular items for each user `(i, n)`, so that at least k are unseen."""
    popularity_ranks = rank_all(count_by(interactions, ["j"]), "n", ["j"]).select(
        "place", "j"
    )
    max_rank = col("n") + k
    blocks = users.withColumn(
        "start", explode(sequence(lit(1), max_rank, lit(_POSITIONS_PER_BLOCK)))
    )
    blocks = blocks.repartition(
        get_shuffle_partitions(interactions.sparkSession), "i", "start"
    )
    ranks = sequence("start", least(col("start") + _POSITIONS_PER_BLOCK - 1, max_rank))
    candidate_ranks = blocks.select("i", explode(ranks).alias("place"))
    return skew_join(candidate_ranks, popularity_ranks, "place").select(
        "i", "j", (-col("place")).alias("score")
    )


def recommend(
    interactions: DataFrame,
    k: int,
    n_neighbours: int = 10,
    min_common: int = 3,
    basket_size: int = 32,
) -> DataFrame:
    """Return the top k unseen items `j` for each user `i` as `(i, place, j)`, or all of them if there are fewer than k.

    Each seen item adds its cosine similarity to the scores of its `n_neighbours` nearest neighbours. Users with fewer
    than k candidates are backfilled with the most popular items.

    Similarity is based on co-occurrence in baskets. Long user histories are split into several baskets, so every row
    is used, the cost is linear in the row count, and a user who has seen every item does not make all items similar.
    """
    validate_k(k)
    hot_users = find_hot_keys(interactions, "i")
    by_user = hot_users.gather(
        interactions.select("i", "j"),
        "i",
        estimate_size_bounded_partitions(interactions.sparkSession, hot_users.n_rows),
    )
    # Keep each user's rows contiguous so that per-user counts are fully aggregated before the shuffle.
    interactions = materialize(
        by_user.select("i", "j").distinct().sortWithinPartitions("i")
    )
    similarities = find_nearest_columns(
        _split_into_baskets(interactions, hot_users, basket_size),
        n_neighbours,
        min_common,
    )
    neighbour_recs = _best(
        _score_neighbour_items(interactions, hot_users, similarities, n_neighbours), k
    )
    neighbour_recs = materialize(
        neighbour_recs.withColumn(
            "is_full", F.max("place").over(Window.partitionBy("i")) == k
        )
    )
    complete_recs = neighbour_recs.filter("is_full")
    partial_recs = neighbour_recs.filter("NOT is_full").select("i", "j", "score")
    fallback_users = materialize(
        count_by(interactions, ["i"]).join(
            neighbour_recs.filter(col("place") == k), "i", "left_anti"
        )
    )
    fallback_recs = _score_popular_items(fallback_users, interactions, k).join(
        union_all(interactions, partial_recs.drop("score")), ["i", "j"], "left_anti"
    )
    return union_all(
        *(
            recs.select("i", "place", "j")
            for recs in (
                complete_recs,
                _best(union_all(partial_recs, fallback_recs), k),
            )
        )
    )
