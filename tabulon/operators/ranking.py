"""Top-k selection, globally or per group. Each task emits only its local top k."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnan,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tabulon.functions import ColumnOrName, as_column
from tabulon.functions.numbers import quantize_score
from tabulon.operators.aggregates import mean_by


def validate_k(k: int) -> None:
    """Raise `ValueError` if k is less than 1."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")


def _deduplicate_top_k_candidates(df: DataFrame, score: Column, k: int) -> DataFrame:
    """Deduplicate only the rows that could be in the top k, to avoid shuffling the rest.

    Rows are hashed into 2k buckets, and each task emits only the maximum score per bucket. Duplicates share a bucket,
    so filtering on the k-th highest bucket maximum keeps at least k distinct rows and few others.
    """
    bucketed_df = df.select(
        pmod(xxhash64("*"), lit(2 * k)).alias("bucket"), score.alias("score")
    )
    top_buckets = (
        bucketed_df.groupBy("bucket")
        .agg(F.max("score").alias("score"))
        .orderBy(desc("score"))
        .limit(k)
    )
    threshold = top_buckets.agg(when(count("*") == k, F.min("score"))).scalar()
    return df.filter(score >= coalesce(threshold, score)).distinct()


def top_k(
    df: DataFrame,
    by: ColumnOrName,
    k: int,
    tiebreak: Sequence[ColumnOrName] = (),
    distinct: bool = False,
    ascending_output: bool = False,
    number: str = "place",
) -> DataFrame:
    """Return the k rows with the highest numeric score `by`, with a 1-based row number as a new first column.

    Null and NaN scores are excluded. Ties are broken by `tiebreak`, so the result never exceeds k
    rows. With `distinct`, identical rows are deduplicated. With `ascending_output`, the same rows are sorted
    and numbered in ascending order of score.
    """
    validate_k(k)
    score = col("_score")
    scored_df = df.withColumn("_score", as_column(by)).filter(
        score.isNotNull() & ~isnan(score)
    )
    if distinct:
        scored_df = _deduplicate_top_k_candidates(scored_df, score, k)
    top_df = scored_df.orderBy(score.desc(), *tiebreak).limit(k)
    # An unpartitioned window is safe here because it processes at most k rows.
    window = Window.orderBy(
        score.asc() if ascending_output else score.desc(), *tiebreak
    )
    return top_df.select(
        F.row_number().over(window).alias(number), *df.columns
    ).orderBy(number)


def top_k_by_mean(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int, **options
) -> DataFrame:
    """Return the k groups with the highest mean, with columns named as in `mean_by`. `options` are passed to `top_k`.

    Means are compared to nine decimal places, and ties are broken by ascending key.
    """
    return top_k(
        mean_by(df, keys, value_col),
        quantize_score(f"mean_{value_col}"),
        k,
        keys,
        **options,
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first k rows of each group sorted by `order_by`, with a 1-based row number `place`."""
    validate_k(k)

    def limit_per_group(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).filter(col("place") <= k)

    # Up to this threshold, Spark itself applies the per-group limit map-side before the shuffle.
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_origin", spark_partition_id()), [*keys, "_origin"]
        ).drop("_origin")
    return limit_per_group(df, keys)
