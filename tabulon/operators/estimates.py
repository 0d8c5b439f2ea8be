"""Frequent-key detection and sampling, with output sizes independent of the table's row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, explode, rand

from tabulon.operators.aggregates import count_by
from tabulon.operators.ranking import top_k_per_group


def find_frequent_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return the non-null keys that account for at least `share` of the rows, with their count `n` and `n_total`.

    A Misra-Gries summary yields at most `2 / share` candidates with no false negatives. Only the
    candidates are then counted, so the long tail of rare keys is never shuffled.
    """
    summary = df.stat.freqItems([key], share / 2)
    candidates = summary.select(explode(summary.columns[0]).alias(key))
    counts = count_by(df.join(broadcast(candidates), key, "left_semi"), [key])
    counts = counts.withColumn("n_total", df.agg(count("*")).scalar())
    return counts.filter(col("n") / col("n_total") >= share)


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample exactly `sample_size` rows per group, uniformly without replacement. Smaller groups are kept in full."""
    sampled_df = top_k_per_group(
        df.withColumn("_lot", rand(seed)), keys, ["_lot"], sample_size
    )
    return sampled_df.select(*df.columns)
