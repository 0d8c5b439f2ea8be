"""Filter low-quality documents using rules with cutoffs calibrated on labelled data.

Two base rules are fixed: a document fails with fewer than 50 words, or with over half of them in repeated n-grams.
Each remaining rule produces a score, whose cutoff `risk_control.py` calibrates per stratum to avoid over-filtering
a language or source whose good documents are atypical. The false rejection bound applies only to documents that
pass the base rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    make_valid_utf8,
    map_from_arrays,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from tabulon.llm.columns import pack_passthrough_columns, text_or_empty
from tabulon.llm.risk_control import RiskBound, certified_cutoffs, ceil_to_grid
from tabulon.llm.staging import staged
from tabulon.llm.text_statistics import STATISTICS, compute_text_statistics
from tabulon.operators.skew import skew_join
from tabulon.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
DEFAULT_RISK_BOUND = RiskBound()


def _build_rules() -> dict[str, Column]:
    """Return each rule's score in [0, 1]; higher is worse. With few labels, only the first rules are calibrated."""
    return {
        "symbols": try_divide("n_symbols", "word_chars"),
        "capitals": try_divide("n_capitals", "word_chars"),
        "digits": try_divide("n_digits", "word_chars"),
        "long_words": 1 - try_divide("n_words", "word_chars"),
        "duplicate_lines": try_divide("n_dup_lines", "n_lines"),
        "repeated_words": try_divide("n_repeat_words", "n_words"),
    }


def _rule_scores() -> Column:
    """Return a map column from rule name to score."""
    return map_from_arrays(lit(list(_build_rules())), array(*_build_rules().values()))


def _stratum(column: str | None) -> Column:
    return coalesce(col(column).cast("string"), lit("")) if column else lit("")


def _row_fingerprint(stratum: str | None) -> list[Column]:
    """Return two hash columns that together identify a row by its id, stratum and text."""
    return [
        xxhash64("doc_id").alias("id_hash"),
        xxhash64(_stratum(stratum), text_or_empty()).alias("content_hash"),
    ]


@staged
def _measure(docs: DataFrame, stratum: str | None) -> DataFrame:
    # Use a generator so the struct is evaluated once, however many of its fields are referenced.
    statistics = inline(
        array(compute_text_statistics(make_valid_utf8(text_or_empty())))
    )
    metrics = docs.select(
        "doc_id",
        _stratum(stratum).alias("stratum"),
        *_row_fingerprint(stratum),
        statistics
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, bound: RiskBound
) -> DataFrame:
    quality = col("quality").cast("int")
    doc_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max(quality) == 1).alias("good"))
    )
    holdout = metrics.filter(~col("base_failed")).join(doc_labels, "doc_id").distinct()
    scores = holdout.select(
        "stratum", explode(_rule_scores()).alias("rule", "score"), "good"
    )
    return certified_cutoffs(scores, bound, priority=list(_build_rules()))


def _apply_quality_rules(
    metrics: DataFrame, labels: DataFrame, bound: RiskBound
) -> DataFrame:
    cutoffs = sort_array(collect_list(struct("rule", "cutoff"))).alias("limits")
    cutoffs_by_stratum = materialize(
        _calibrate_cutoffs(metrics, labels, bound).groupBy("stratum").agg(cutoffs)
    )
    violations = F.filter(
        "limits",
        lambda limit: ceil_to_grid(_rule_scores()[limit["rule"]]) > limit["cutoff"],
    )
    evaluated = skew_join(metrics, cutoffs_by_stratum, "stratum", "left").withColumn(
        "failed_rules", coalesce(violations["rule"], array().cast("array<string>"))
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def compute_quality_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | None = "lang",
    bound: RiskBound = DEFAULT_RISK_BOUND,
) -> DataFrame:
    """Return the cutoffs that `evaluate_quality` applies, with their calibration statistics."""
    return _calibrate_cutoffs(_measure(docs, stratum), labels, bound)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | None = "lang",
    bound: RiskBound = DEFAULT_RISK_BOUND,
) -> DataFrame:
    """Return `doc_id`, text statistics, `base_failed`, `kept` and the calibrated `failed_rules` for each input row.

    `labels` (`doc_id`, `quality`) is the holdout set: 1 is good, 0 is bad, other values are ignored, and a document
    with both labels is good. Duplicate holdout rows count once. Each value of the `stratum` column is calibrated
    separately, with null treated as the empty string; pass None for a single stratum. Only the base rules apply to
    strata with too few labels. A null text has no words and fails. Other columns are ignored.
    """
    evaluated = _apply_quality_rules(_measure(docs, stratum), labels, bound)
    return evaluated.select(
        "doc_id", *STATISTICS, "base_failed", "kept", "failed_rules"
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str | None = "lang",
    bound: RiskBound = DEFAULT_RISK_BOUND,
) -> DataFrame:
    """Return the input rows that pass `evaluate_quality`, unchanged."""
    join_keys = ["id_hash", "content_hash"]
    rejected = materialize(
        _apply_quality_rules(_measure(docs, stratum), labels, bound)
        .filter(~col("kept"))
        .select(*join_keys)
    )
    # Rejected rows grow with the corpus, so never broadcast them; a shuffle hash join avoids sorting the texts.
    keyed_docs = docs.select(pack_passthrough_columns(docs), *_row_fingerprint(stratum))
    return keyed_docs.join(
        rejected.hint("shuffle_hash"), join_keys, "left_anti"
    ).select("row.*")
