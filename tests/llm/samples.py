"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from tabulon.sources.tables import get_table_path
from tests.support import create_arrow_table, create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Synthetic edge cases: nulls, blanks, duplicate rows and IDs, non-Latin scripts, boundary IDs and a very long text.
_PASSAGE = " ".join(f"shared{n}" for n in range(60))
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, _PASSAGE),
    (5, _PASSAGE),
    (6, f"Größe 漢字 🙂\u00a0x\x00y\n{_PASSAGE}\n\nÉnd"),
    (None, " ".join(f"anonymous{n}" for n in range(70))),
    (None, None),
    (-(2**63), "Two WORDS"),
    (2**63 - 1, "two  words"),
    (7, "\n".join(" ".join(f"w{line}x{n}" for n in range(20)) for line in range(1500))),
]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = [
    "row",
    "data",
    "text_id",
    "spans",
    "count",
    "group",
    "line",
    "removed",
    "score",
    "c0",
    "in0",
    "a.b",
]


def documents(spark, rows):
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def write_corpus(data_dir, **tables):
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            get_table_path(data_dir, name),
        )
    return str(data_dir)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_NAMES))


def assert_passed_through(result, replaced=()):
    assert len(set(result.columns)) == len(result.columns)
    table = result.toArrow()
    for name in set(CLASHING_NAMES) - set(replaced):
        assert set(table[name].to_pylist()) == {"mine"}


def random_words(rng, count, vocab_size=5000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(rng, words, n_edits, vocab_size=5000):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(2), vocab_size
        )
    return words


def generate_near_duplicates(
    seed, n_groups, vocab_size=5000, lengths=(1, 2, 3, 6, 12, 17, 33, 66, 130, 300)
):
    """Generate groups of near-duplicate texts of varying lengths, with shuffled IDs and up to a few word edits each."""
    rng, texts = random.Random(seed), []
    for _ in range(n_groups):
        words = random_words(rng, rng.choice(lengths), vocab_size)
        texts += [
            " ".join(apply_random_edits(rng, words, rng.randrange(4), vocab_size))
            for _ in range(rng.randrange(1, 6))
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))
