"""Calibrate cutoffs on a labelled holdout set to bound the false rejection rate.

A cutoff with at most k good holdout documents above it costs k + 1 budget units. If the cutoffs of several rules
cost u units in total, the probability that they reject more than a fraction p of all good documents is at most
P(Binomial(n, p) < u), regardless of dependence between the rules (Wald, "An Extension of Wilks' Method for Setting
Tolerance Limits", 1943). One exact binomial test therefore sets each stratum's budget, which its rules share. A
Bonferroni correction is applied across strata. The guarantee holds for any choice among the certified cutoffs
(Angelopoulos et al., "Learn then Test", 2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    nullifzero,
    row_number,
    sequence,
    struct,
    when,
)

from tabulon.llm.staging import staged
from tabulon.sources.scratch import materialize

# Scores are in [0, 1], and cutoffs are multiples of 1 / GRID_SIZE.
GRID_SIZE = 1000


@dataclass(frozen=True)
class RiskBound:
    """With probability `confidence`, the cutoffs reject at most `false_rejection` of every stratum's good documents.

    The guarantee assumes that the labelled documents are an independent sample of their stratum.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )


def ceil_to_grid(score: Column) -> Column:
    """Clamp a score to [0, 1] and round it up to the nearest grid point."""
    return ceil(least(greatest(score, lit(0.0)), lit(1.0)) * GRID_SIZE) / GRID_SIZE


def max_tolerated_failures(n: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(n, rate) <= k) <= alpha, or -1 if none exists. Requires alpha <= 0.5."""

    def accumulate_cdf(acc: Column, k: Column) -> Column:
        cdf = acc["tail"] + exp(acc["log_mass"])
        log_mass = acc["log_mass"] + log((n - k) / (k + 1) * (rate / (1 - rate)))
        max_k = when(cdf <= alpha, k).otherwise(acc["largest"])
        return struct(
            log_mass.alias("log_mass"), cdf.alias("tail"), max_k.alias("largest")
        )

    log_p_zero = n * log1p(lit(-rate))
    initial = struct(
        log_p_zero.alias("log_mass"),
        lit(0.0).alias("tail"),
        lit(-1).cast("long").alias("largest"),
    )
    return aggregate(sequence(lit(0), floor(n * rate)), initial, accumulate_cdf)[
        "largest"
    ]


def _allocate_rejection_budgets(
    histogram: DataFrame, bound: RiskBound, priority: Sequence[str]
) -> DataFrame:
    """Return `n_good` and the allowed false rejections `n_tolerated` (budget units minus one) per stratum and rule."""
    n_strata = histogram.agg(count_distinct("stratum")).first()[0]
    alpha = (1 - bound.confidence) / max(n_strata, 1)
    stratum_window = Window.partitionBy("stratum")
    priority_rank = nullifzero(
        array_position(lit(list(priority)).cast("array<string>"), col("rule"))
    )
    rule_counts = histogram.groupBy("stratum", "rule").agg(
        F.sum("good").alias("n_good")
    )
    budgets = rule_counts.withColumns(
        {
            "n_units": max_tolerated_failures(
                col("n_good"), bound.false_rejection, alpha
            )
            + 1,
            "n_rules": count("*").over(stratum_window),
            "place": row_number().over(
                stratum_window.orderBy(priority_rank.asc_nulls_last(), "rule")
            ),
        }
    )
    n_tolerated = floor((col("n_units") - col("place")) / col("n_rules"))
    return budgets.select("stratum", "rule", "n_good", n_tolerated.alias("n_tolerated"))


@staged
def certified_cutoffs(
    holdout: DataFrame, bound: RiskBound, priority: Sequence[str] = ()
) -> DataFrame:
    """Select a `cutoff` per stratum and rule, given one `(stratum, rule, score, good)` row per document and rule.

    Scores above a cutoff are rejected. Each stratum's budget is allocated round-robin to its rules, ordered by
    `priority` and then by name, so with few labels only the first rules get any. Each rule uses the certified cutoff
    with the fewest holdout errors, breaking ties by the highest cutoff. A rule is omitted if no cutoff is certified
    or none rejects more bad documents than good ones. `n_good`, `n_tolerated`, `good_rejected` and `bad_rejected`
    report the calibration statistics. Scores are pre-aggregated per grid point, which bounds each window partition
    by the grid size.
    """
    is_good = col("good")
    histogram = materialize(
        holdout.groupBy(
            "stratum", "rule", ceil_to_grid(col("score")).alias("point")
        ).agg(count_if(is_good).alias("good"), count_if(~is_good).alias("bad"))
    )
    budgets = materialize(_allocate_rejection_budgets(histogram, bound, priority))

    cumulative_window = Window.partitionBy("stratum", "rule").orderBy(desc("point"))
    candidates = histogram.filter(col("point") > 0).select(
        "stratum",
        "rule",
        ((F.round(col("point") * GRID_SIZE) - 1) / GRID_SIZE).alias("cutoff"),
        F.sum("good").over(cumulative_window).alias("good_rejected"),
        F.sum("bad").over(cumulative_window).alias("bad_rejected"),
    )
    gain = col("bad_rejected") - col("good_rejected")
    certified = candidates.join(budgets, ["stratum", "rule"]).filter(
        col("good_rejected") <= col("n_tolerated")
    )
    rank = row_number().over(
        Window.partitionBy("stratum", "rule").orderBy(gain.desc(), desc("cutoff"))
    )
    return (
        certified.filter(gain > 0)
        .withColumn("place", rank)
        .filter(col("place") == 1)
        .drop("place")
    )
