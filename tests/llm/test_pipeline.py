import random

import pytest

import corpus_pipeline
from tabulon.llm import queries
from tabulon.llm.command import main
from tabulon.llm.tables import load_corpus_table
from tabulon.sources.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    random_words,
    with_clashing_columns,
    write_corpus,
)
from tests.support import get_executed_plan

NATIVE_QUERIES = [queries.chat_formatting, queries.line_dedup, queries.quality_rules]
OTHER_QUERIES = [
    queries.suffix_array_dedup,
    queries.ngram_jaccard_join,
    queries.url_filters,
    queries.benchmark_decontamination,
    queries.toxicity_scores,
    queries.bpe_round_trip,
    queries.token_counts,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    "query", NATIVE_QUERIES + OTHER_QUERIES, ids=lambda query: query.__name__
)
def test_returns_empty_result_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda query: query.__name__)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_tables, writes, query
):
    plans = [
        get_executed_plan(query(spark, sample_tables)),
        *(write.plan for write in writes),
    ]
    assert len(plans) > 1
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        if node in "".join(plans)
    ]


def test_each_stage_drops_expected_documents(spark, tmp_path, tokenizer):
    rng = random.Random(0)
    clean_texts = [" ".join(random_words(rng, 150)) for _ in range(8)]
    # Synthetic data: one or two documents for each stage to filter out.
    texts = dict(enumerate(clean_texts[:4])) | {
        10: "too short",
        11: "buy now " * 50,
        20: clean_texts[0],
        21: f"{clean_texts[4]}\n{clean_texts[1]}",
        30: f"{clean_texts[2]} and more",
        40: f"{clean_texts[5]} {clean_texts[6][:150].upper()}",
    }
    rows = [(n, text, "en", "web", len(text)) for n, text in texts.items()]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, clean_texts[6])])
    docs, expected_ids = load_corpus_table(spark, data_dir, "documents"), set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], [{10, 11}, {20}, {30}, {40}], strict=True
    ):
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        expected_ids -= dropped_ids
        assert docs.dtypes == input_docs.dtypes
        output_rows = docs.collect()
        assert sorted(row.doc_id for row in output_rows) == sorted(expected_ids)
        assert all(row.n_chars == len(row.text) for row in output_rows)

    texts[21] = clean_texts[4]
    actual = {
        row.doc_id: (row.ids, row.round_trip)
        for row in corpus_pipeline.run(spark, data_dir).collect()
    }
    assert actual == {n: (tokenizer.encode(texts[n]).ids, True) for n in expected_ids}


@pytest.mark.parametrize(("number", "n_rows"), list(enumerate([5, 12, 9, 12, 12])))
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, tmp_path, number, n_rows
):
    data_dir = write_corpus(
        tmp_path, documents=[(*row, None, None, None) for row in EDGE_CASE_DOCUMENTS]
    )
    docs = with_clashing_columns(load_corpus_table(spark, data_dir, "documents"))
    result = corpus_pipeline.STAGES[number][1](spark, docs, data_dir)
    assert len(result.collect()) == n_rows
    assert (result.dtypes == docs.dtypes) == (number < 4)


def test_cli_writes_query_result_and_rejects_existing_output_dir(spark, tmp_path):
    args = [
        "url-filters",
        write_corpus(tmp_path, pages=[(1, "a://x.com/de/", "")]),
        str(tmp_path / "out"),
    ]
    main(args)
    assert spark.read.parquet(args[-1]).first().verdict == "block"
    with pytest.raises(SystemExit, match="exists"):
        main(args)
