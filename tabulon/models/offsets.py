"""An additive bias model that predicts the global mean plus one offset for each of two keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from tabulon.operators.skew import find_hot_keys, pinned, skew_join
from tabulon.sources.scratch import LoopState


@dataclass(frozen=True)
class BiasModel:
    """The global mean and a mapping from each key column name to its `(key, n, mean, offset)` table."""

    mean: float
    tables: dict[str, DataFrame]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. Null and unseen keys get an offset of 0."""
        scored_df = df.withColumn(output_col, lit(self.mean))
        for key, table in self.tables.items():
            scored_df = skew_join(
                scored_df,
                table.select(key, "offset"),
                key,
                "left",
                find_hot_keys(df, key),
            )
            scored_df = scored_df.select(
                *df.columns, (col(output_col) + zeroifnull("offset")).alias(output_col)
            )
        return scored_df


def fit_bias_model(
    df: DataFrame,
    first_key: str,
    second_key: str,
    value_col: str,
    damping: float,
    sweeps: int,
) -> BiasModel:
    """Alternately fit the offsets of `first_key` and `second_key` for `sweeps` iterations, starting from 0.

    A key's offset is the sum of its residuals under the rest of the model, divided by its row count plus
    `damping`. This shrinks the offsets of keys with few rows towards 0.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, not {sweeps}")
    training_df = df.select(first_key, second_key, value_col)
    global_mean = training_df.agg(avg(value_col)).first()[0] or 0.0
    offset = F.sum(col(value_col) - global_mean - zeroifnull("offset")) / (
        count("*") + damping
    )
    aggregations = [
        count("*").alias("n"),
        avg(value_col).alias("mean"),
        offset.alias("offset"),
    ]

    def fit_offsets(key: str, with_other_offset: DataFrame) -> DataFrame:
        return with_other_offset.groupBy(key).agg(*aggregations)

    hot_keys = find_hot_keys(training_df, first_key)
    state = LoopState()
    first_offsets = fit_offsets(first_key, training_df.withColumn("offset", lit(0.0)))
    with pinned(training_df, first_key, "left", hot_keys) as join_first, pinned(
        training_df, second_key, "left"
    ) as join_second:
        for _ in range(sweeps - 1):
            first_offsets, _ = state.save(
                fit_offsets(
                    first_key,
                    join_second(fit_offsets(second_key, join_first(first_offsets))),
                )
            )
    return BiasModel(
        global_mean,
        {
            first_key: first_offsets,
            second_key: fit_offsets(
                second_key,
                skew_join(training_df, first_offsets, first_key, "left", hot_keys),
            ),
        },
    )
