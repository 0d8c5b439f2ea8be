import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tabulon.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    compute_quality_cutoffs,
)
from tabulon.llm.queries import quality_rules
from tabulon.llm.risk_control import (
    RiskBound,
    certified_cutoffs,
    max_tolerated_failures,
)
from tabulon.sources.tables import get_table_path
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support import create_df, rows_of

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
HOLDOUT_SCHEMA = "stratum string, rule string, score double, good boolean"


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id long, quality int")


@pytest.mark.parametrize(
    ("rate", "level"), [("0.05", "0.05"), ("0.01", "0.002"), ("0.4", "0.01")]
)
def test_max_tolerated_failures_matches_exact_binomial_tail(spark, rate, level):
    p = Fraction(rate)

    def compute_exact_max_failures(n):
        tails = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(int(n * p) + 1)
        )
        return sum(tail <= Fraction(level) for tail in tails) - 1

    sizes_df = create_df(
        spark, [(n,) for n in (0, 1, 58, 59, 300, 618, 619, 2000)], "n long"
    )
    actual = rows_of(
        sizes_df.select(
            "n", max_tolerated_failures(col("n"), float(rate), float(level))
        )
    )
    assert actual == [(n, compute_exact_max_failures(n)) for n, _ in actual]


def test_risk_bound_holds_jointly_across_strata(spark):
    # Good documents have uniform scores, so a cutoff c has a false rejection rate of 1 - c.
    # The many bad documents push the cutoff down.
    rng = random.Random(0)
    rows = [
        (str(stratum), "r", rng.random(), n < 400)
        for stratum in range(60)
        for n in range(1600)
    ]
    cutoffs = certified_cutoffs(
        create_df(spark, rows, HOLDOUT_SCHEMA), RiskBound(0.1, 0.9)
    ).collect()
    assert len(cutoffs) == 60
    assert all(
        0.9 <= row.cutoff < 0.98 and row.good_rejected <= row.n_tolerated
        for row in cutoffs
    )
    [single_stratum] = certified_cutoffs(
        create_df(spark, rows[:1600], HOLDOUT_SCHEMA), RiskBound(0.1, 0.9)
    ).collect()
    assert single_stratum.n_tolerated > cutoffs[0].n_tolerated


def test_risk_bound_holds_jointly_across_rules(spark):
    # Scores are independent and uniform, so the true retention rate of good documents is the product of the cutoffs.
    rng = random.Random(0)
    rows = [
        (str(s), rule, rng.random(), n < 200)
        for s in range(40)
        for n in range(800)
        for rule in "abcd"
    ]
    cutoffs = certified_cutoffs(
        create_df(spark, rows, HOLDOUT_SCHEMA), RiskBound(0.1, 0.9)
    ).collect()
    retention_rates = [
        math.prod(row.cutoff for row in cutoffs if row.stratum == str(s))
        for s in range(40)
    ]
    assert all(0.9 <= rate < 1 for rate in retention_rates)


def test_small_holdout_certifies_only_highest_priority_rules(spark):
    # At these bounds, the first four units of risk budget require 59, 93, 124 and 153 good documents respectively.
    sizes = (58, 59, 93, 153)
    rows = [
        (str(size), rule, float(n < 0), n >= 0)
        for size in sizes
        for n in range(-3, size)
        for rule in "abc"
    ]
    cutoffs = certified_cutoffs(
        create_df(spark, rows, HOLDOUT_SCHEMA), RiskBound(0.05, 0.8), priority=["c"]
    )
    assert {
        (int(row.stratum), row.rule): row.n_tolerated for row in cutoffs.collect()
    } == {
        (59, "c"): 0,
        (93, "c"): 0,
        (93, "a"): 0,
        (153, "c"): 1,
        (153, "a"): 0,
        (153, "b"): 0,
    }


def test_calibrates_cutoffs_per_eligible_stratum(spark):
    rng = random.Random(1)

    def generate_text(n_symbols):
        return " ".join(
            word + "#" * (n < n_symbols) for n, word in enumerate(random_words(rng, 60))
        )

    # Synthetic data: symbols indicate low quality in prose but are normal in code. The third stratum has few labels.
    specs = [
        ("prose", 0, 1, 200),
        ("prose", 30, 0, 20),
        (None, 30, 1, 200),
        ("rare", 0, 1, 5),
        ("rare", 30, 0, 5),
    ]
    rows = [
        (lang, generate_text(n_symbols), label)
        for lang, n_symbols, label, count in specs
        for _ in range(count)
    ]
    docs = create_df(
        spark,
        [(n, *row[:2]) for n, row in enumerate(rows)],
        "doc_id long, lang string, text string",
    )
    labels = create_labels_df(
        spark, [(n, row[2]) for n, row in enumerate(rows) if n % 4]
    )
    bound = RiskBound(0.3, 0.9)
    rejected = [
        row
        for row in evaluate_quality(docs, labels, bound=bound).collect()
        if not row.kept
    ]
    assert {row.doc_id for row in rejected} == set(range(200, 220))
    assert all("symbols" in row.failed_rules for row in rejected)
    assert {
        row.stratum
        for row in compute_quality_cutoffs(docs, labels, bound=bound).collect()
    } == {"prose"}
    assert drop_low_quality(docs, labels, bound=bound).count() == len(rows) - 20


def test_handles_edge_cases_and_column_name_collisions(spark):
    rng = random.Random(2)
    repetitive_rows = [
        (100 + n, "".join(rng.choices(["a ", "A ", "b#\n", "<c>\r\n", " \n"], k=n)))
        for n in range(90)
    ]
    rows = EDGE_CASE_DOCUMENTS + repetitive_rows
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "lang", lit(None).cast("string")
    )
    labels = create_labels_df(
        spark, [(5, 1), (5, 0), (6, None), (None, 1), (7, 3), (99, 1)]
    )
    quality_df = evaluate_quality(docs, labels)
    assert Counter(rows_of(quality_df.select(*BASE_COLUMNS))) == Counter(
        (n, *brute_force.base_statistics(t)) for n, t in rows
    )
    assert all(row.kept != row.base_failed for row in quality_df.collect())
    filtered_df = drop_low_quality(docs, labels)
    assert filtered_df.columns == docs.columns
    expected = [row for row in rows if not brute_force.base_statistics(row[1])[-1]]
    assert Counter(rows_of(filtered_df.select("doc_id", "text"))) == Counter(expected)


def test_sample_corpus(spark, sample_tables, sample_documents):
    result = quality_rules(spark, sample_tables)
    assert rows_of(result.select(*BASE_COLUMNS)) == sorted(
        (n, *brute_force.base_statistics(t)) for n, t in sample_documents
    )
    good_ids = {
        row["doc_id"]
        for row in pq.read_table(get_table_path(sample_tables, "labels")).to_pylist()
        if row["quality"]
    }
    kept_flags = [
        row.kept
        for row in result.collect()
        if row.doc_id in good_ids and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.95 * len(kept_flags)
