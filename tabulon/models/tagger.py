"""A naive Bayes classifier that predicts a single tag for a short text."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
)

from tabulon.functions.numbers import quantize_score
from tabulon.operators.aggregates import count_by
from tabulon.operators.ranking import top_k_per_group
from tabulon.operators.rows import explode_tags, union_all
from tabulon.operators.skew import skew_join
from tabulon.sources.scratch import materialize, materialize_with_metrics


def _extract_distinct_words(text_col: str) -> Column:
    return array_distinct(regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{M}]+"), 0))


def predict_tags(
    train_df: DataFrame, input_df: DataFrame, smoothing: float = 10.0
) -> DataFrame:
    """Train on `train_df` `(text, tags)` and replace each input row's `text` with its most likely `tag`.

    The other columns of `input_df` must uniquely identify a row. Without tagged training rows, the result is empty.

    Each word's tag counts are smoothed with `smoothing` pseudo-counts, distributed according to the tag priors.
    A word then contributes the same factor to every tag it never co-occurs with, so only observed pairs need a
    row. Among the tags that co-occur with none of a text's words, only the most frequent can be predicted.
    """
    keys = input_df.drop("text").columns
    labeled_df = explode_tags(train_df, "tags")
    tag_counts, metrics = materialize_with_metrics(
        count_by(labeled_df, ["tag"]),
        total=F.sum("n"),
        most=F.max("n"),
        commonest=F.max(struct("n", "tag"))["tag"],
    )
    if not metrics["total"]:
        return input_df.select(*keys, lit("").alias("tag")).limit(0)
    priors = tag_counts.select("tag", (col("n") / metrics["total"]).alias("share"))
    word_tag_counts = materialize(
        count_by(
            explode_tags(labeled_df, _extract_distinct_words("text"), "word"),
            ["word", "tag"],
        )
    )
    word_weights = skew_join(word_tag_counts, priors, "tag").select(
        "word",
        "tag",
        "share",
        log1p(col("n") / (smoothing * col("share"))).alias("evidence"),
    )
    scores = (
        skew_join(
            input_df.select(
                *keys, explode(_extract_distinct_words("text")).alias("word")
            ),
            word_weights,
            "word",
        )
        .groupBy(*keys, "tag")
        .agg((log(F.max("share")) + F.sum("evidence")).alias("score"))
    )
    fallback = input_df.select(*keys).withColumns(
        {
            "tag": lit(metrics["commonest"]),
            "score": lit(math.log(metrics["most"] / metrics["total"])),
        }
    )
    predictions = top_k_per_group(
        union_all(scores, fallback), keys, [quantize_score("score").desc(), "tag"], 1
    )
    return predictions.select(*keys, "tag")
