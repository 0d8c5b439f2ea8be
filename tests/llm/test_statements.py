"""Compare corpus queries that can be expressed in SQL against their reference SQL run in DuckDB."""

import duckdb
import pytest

from tabulon.catalog import get_reference_sql
from tabulon.llm import queries
from tabulon.sources.tables import get_table_path
from tests.llm.samples import CORPUS_SCHEMAS, EDGE_CASE_DOCUMENTS, write_corpus

QUERIES_WITH_REFERENCE_SQL = [
    queries.ngram_jaccard_join,
    queries.url_filters,
    queries.benchmark_decontamination,
    queries.chat_formatting,
]


@pytest.fixture
def odd_tables(tmp_path):
    # The URLs, benchmark items and chat turns are synthetic.
    urls = [
        None,
        "",
        "example.org/es/",
        "a://EXAMPLE.org/en/12?q",
        "a://xexample.org/es/",
        "a://my-poker.net#/",
    ]
    turns = [
        (1, 0, "user", "hi"),
        (2, 5, "user", "hi"),
        (2, None, "assistant", "🙂"),
        (3, 0, None, None),
    ]
    return write_corpus(
        tmp_path,
        documents=[(*row, None, None, None) for row in EDGE_CASE_DOCUMENTS],
        benchmark=[
            (10, "TWO, words"),
            (9, "two"),
            (None, "one"),
            (3, None),
            (4, EDGE_CASE_DOCUMENTS[4][1][:200]),
        ],
        pages=[(n // 2, url, None) for n, url in enumerate(urls)] * 2,
        conversations=[*turns, *turns, (None, 0, "user", "stray"), (4, 1, None, "")],
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
@pytest.mark.parametrize(
    "query", QUERIES_WITH_REFERENCE_SQL, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    db = duckdb.connect()
    for name in CORPUS_SCHEMAS:
        db.read_parquet(get_table_path(data_dir, name)).to_table(name)
    actual = query(spark, data_dir).toArrow()
    expected = db.sql(get_reference_sql(query)).to_arrow_table()
    assert actual.num_rows > 0
    assert sorted(map(repr, actual.to_pylist())) == sorted(
        map(repr, expected.to_pylist())
    )
