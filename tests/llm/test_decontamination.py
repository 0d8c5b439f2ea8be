import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabulon.llm import decontamination
from tabulon.llm.decontamination import (
    BenchmarkIndex,
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    remove_benchmark_spans,
)
from tabulon.llm.queries import benchmark_decontamination
from tabulon.sources.tables import get_table_path
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_passed_through,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support import create_df, get_executed_plan, rows_of


def benchmark(spark, items):
    return create_df(spark, items, "item_id long, text string")


def assert_matches_brute_force(result, n_rows, items, width=13):
    rows = result.collect()
    assert len(rows) == n_rows
    expected = brute_force.measure_contamination(
        [row.text for row in rows], items, width
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == list(expected)


def generate_small_vocab_texts(seed, count, length_limit):
    rng = random.Random(seed)
    return [
        (n, ", ".join(random_words(rng, rng.randrange(length_limit), 6)))
        for n in range(count)
    ]


@pytest.mark.parametrize("max_bytes", [150, 1 << 20])
def test_finds_all_ngram_matches_with_single_or_multiple_scans(spark, max_bytes):
    rows = generate_small_vocab_texts(0, 200, 40)
    items = generate_small_vocab_texts(1, 25, 9)
    rule = ContaminationRule(width=4, max_broadcast_bytes=max_bytes)
    assert_matches_brute_force(
        find_contamination(documents(spark, rows), benchmark(spark, items), rule),
        200,
        items,
        4,
    )


def test_verifies_matches_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda words, width: np.zeros_like(words[width - 1 :]),
    )
    texts = [text for _, text in generate_small_vocab_texts(2, 30, 30)]
    items = generate_small_vocab_texts(3, 20, 8)
    index = BenchmarkIndex(
        pa.Table.from_pylist([{"item_id": n, "data": text} for n, text in items]), 3
    )
    null_spans = pa.nulls(
        len(texts), pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32()}))
    )
    n_words, n_hit, _, matched_ids = index.scan(pa.array(texts), null_spans)
    assert list(zip(n_words, n_hit, matched_ids.to_pylist(), strict=True)) == list(
        brute_force.measure_contamination(texts, items, 3)
    )


def test_drops_documents_at_five_percent_word_overlap(spark):
    rows = [
        (1, "Secret" + " x" * 19),
        (2, "secret" + " x" * 20),
        (3, "secrets"),
        (4, None),
    ]
    result = drop_contaminated(
        documents(spark, rows), benchmark(spark, [(1, "SECRET!")])
    )
    assert rows_of(result) == rows[1:]
    assert "Exchange" not in get_executed_plan(result)


def test_removes_matched_spans_from_original_text(spark):
    docs = with_clashing_columns(
        documents(
            spark, [(1, "Ünd so: What IS two-plus two? Four."), (2, None), (3, "two")]
        )
    )
    result = remove_benchmark_spans(
        docs, benchmark(spark, [(1, "what is two plus two")])
    )
    assert result.columns == docs.columns
    assert rows_of(result.select("doc_id", "text")) == [
        (1, "Ünd so: ? Four."),
        (2, None),
        (3, "two"),
    ]


# Synthetic edge cases: null and duplicate IDs, and items without words.
EDGE_CASE_ITEMS = [
    (1, None),
    (2, "?!"),
    (None, "one"),
    (3, "two words"),
    (3, "GRÖße"),
    (3, "größe"),
    EDGE_CASE_DOCUMENTS[4],
]


@pytest.mark.parametrize("items", [EDGE_CASE_ITEMS * 2, EDGE_CASE_ITEMS[:2], []])
def test_handles_edge_cases_and_column_name_collisions(spark, items):
    result = find_contamination(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)),
        benchmark(spark, items),
    )
    assert_matches_brute_force(result, len(EDGE_CASE_DOCUMENTS), items)
    assert_passed_through(result)


def test_sample_corpus(spark, sample_tables, sample_documents):
    table = pq.read_table(get_table_path(sample_tables, "benchmark"))
    items = [(row["item_id"], row["text"]) for row in table.to_pylist()]
    expected_stats = brute_force.measure_contamination(
        [text for _, text in sample_documents], items
    )
    expected = [
        (
            doc_id,
            n,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            0 < n <= 20 * n_hit,
        )
        for (doc_id, _), (n, n_hit, ids) in zip(
            sample_documents, expected_stats, strict=True
        )
    ]
    assert rows_of(benchmark_decontamination(spark, sample_tables)) == sorted(expected)
    assert any(row[-1] for row in expected)
