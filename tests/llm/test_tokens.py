import os
import random
import sys
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from tabulon.llm.bpe import (
    decode,
    decode_block,
    encode,
    encode_block,
    find_unmergeable_boundaries,
)
from tabulon.llm.pretokens import find_pretoken_boundaries
from tabulon.llm.queries import bpe_round_trip, token_counts
from tabulon.llm.token_counts import count_block_tokens, count_tokens
from tabulon.llm.vocabulary import load_vocabulary
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_passed_through,
    documents,
    with_clashing_columns,
)
from tests.support import create_df, get_executed_plan, rows_of

TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u0085\x1c\x00'stdmS1٣!é漢🙂\u0301",
    "re",
    "ve",
    "ll",
    "  ",
    "aaa",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join) | st.text(
    max_size=20
)


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=12))
def test_ids_counts_and_round_trip_match_reference_tokenizer(
    vocabulary, tokenizer, texts
):
    expected = reference_token_ids(tokenizer, texts)
    ids = encode_block(pa.array(texts), vocabulary)
    assert ids.to_pylist() == expected
    assert count_block_tokens(pa.array(texts), vocabulary).tolist() == list(
        map(len, expected)
    )
    assert decode_block(ids, vocabulary).to_pylist() == texts


def test_pretokenization_matches_reference_for_all_code_points(vocabulary):
    code_points = [
        code_point
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    random.Random(0).shuffle(code_points)
    pretokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for start in range(0, len(code_points), 20_000):
        text = "".join(map(chr, code_points[start : start + 20_000]))
        data = np.frombuffer(text.encode(), np.uint8)
        boundaries = find_pretoken_boundaries(
            data, np.array([0, len(data)]), vocabulary.kinds, ()
        )
        assert np.diff(np.flatnonzero(boundaries)).tolist() == [
            len(pretoken) for pretoken, _ in pretokenize(text)
        ]


def test_long_runs_and_special_tokens_split_across_texts(vocabulary, tokenizer):
    letters = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    texts = [
        "a" * 50_001,
        " " * 10_000 + "x",
        "=" * 9_999,
        letters,
        "jq漢" * 999,
        "<|endof",
        "text|>",
        "it'",
        "s",
    ]
    expected = reference_token_ids(tokenizer, texts)
    assert encode_block(pa.array(texts), vocabulary).to_pylist() == expected
    assert count_block_tokens(pa.array(texts), vocabulary).tolist() == list(
        map(len, expected)
    )


def test_unmergeable_boundaries_split_words_but_not_tokens(vocabulary, tokenizer):
    text = "jqxzjß漢字éñ" * 3
    boundaries = set(
        np.flatnonzero(
            find_unmergeable_boundaries(
                np.frombuffer(text.encode(), np.uint8), vocabulary
            )
        )
        + 1
    )
    assert boundaries and boundaries <= set(
        np.cumsum([len(token) for token in tokenizer.encode(text).tokens])
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    rng = random.Random(0)
    id_sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(n % 9)]
        for n in range(300)
    ]
    rows = [*enumerate(id_sequences), (300, None), (301, [None, -1, 64, 50256])]
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ] + ["", "a<|endoftext|>"]
    assert rows_of(
        decode(create_df(spark, rows, "doc_id long, ids array<int>"), vocabulary)
    ) == list(enumerate(expected))


def test_edge_case_rows_and_column_name_collisions(spark, vocabulary, tokenizer):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    expected = reference_token_ids(tokenizer, texts)
    encoded_df = encode(docs_df, vocabulary)
    counts_df = count_tokens(docs_df, vocabulary)
    assert [row.ids for row in encoded_df.collect()] == expected
    assert [row.text for row in decode(encoded_df, vocabulary).collect()] == texts
    expected_counts = [
        (len(text.encode()), len(ids), len(ids) > 1024)
        for text, ids in zip(texts, expected, strict=True)
    ]
    assert [
        (row.n_bytes, row.n_tokens, row.over_limit) for row in counts_df.collect()
    ] == expected_counts
    for result in (encoded_df, counts_df):
        assert_passed_through(result)
        assert "Exchange" not in get_executed_plan(result)


def test_rejects_non_byte_level_vocabulary(vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_corpus(spark, sample_tables, sample_documents, tokenizer):
    id_sequences = reference_token_ids(
        tokenizer, [text for _, text in sample_documents]
    )
    rows = sorted(
        (doc_id, text.encode(), ids)
        for (doc_id, text), ids in zip(sample_documents, id_sequences, strict=True)
    )
    assert rows_of(token_counts(spark, sample_tables)) == [
        (doc_id, len(raw), len(ids), len(ids) > 1024) for doc_id, raw, ids in rows
    ]
    assert rows_of(bpe_round_trip(spark, sample_tables)) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(raw).hexdigest(),
        )
        for doc_id, raw, ids in rows
    ]
