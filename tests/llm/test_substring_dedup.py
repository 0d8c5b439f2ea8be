import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tabulon.llm import substring_dedup
from tabulon.llm.queries import suffix_array_dedup
from tabulon.llm.substring_dedup import remove_repeated_substrings
from tabulon.llm.suffix_array import build_lcp_array, s_type_mask, build_suffix_array
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_passed_through,
    documents,
    generate_near_duplicates,
    with_clashing_columns,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"\0" * 9, b"a", b"ab", b"banana" * 4, b"\xff"])
).map(b"".join)


@settings(max_examples=300, deadline=None, database=None)
@given(st.binary(max_size=80) | REPETITIVE_BYTES)
@example(b"")
@example(b"a" * 100)
def test_suffix_and_lcp_arrays_match_brute_force(raw):
    text = np.frombuffer(raw, np.uint8)
    expected = sorted(range(len(raw)), key=lambda i: raw[i:])
    suffixes = build_suffix_array(text)
    assert suffixes.tolist() == expected
    expected_lcp = [
        len(commonprefix([raw[a:], raw[b:]]))
        for a, b in pairwise([len(raw), *expected])
    ]
    assert build_lcp_array(text, suffixes).tolist() == expected_lcp


def test_s_type_mask_marks_suffixes_smaller_than_their_successor():
    raw = b"mississippi"
    mask = s_type_mask(np.frombuffer(raw, np.uint8))
    assert mask.tolist() == [raw[i:] < raw[i + 1 :] for i in range(len(raw))]


def assert_matches_brute_force(result, rows, length):
    reference = brute_force.repeated_substrings([text for _, text in rows], length)
    expected = [
        (doc_id, tuple(spans), kept_bytes)
        for (doc_id, _), (spans, kept_bytes) in zip(rows, reference, strict=True)
    ]
    actual = result.collect()
    assert Counter(
        (r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept_bytes)) for r in actual
    ) == Counter(expected)
    assert all(
        r.n_removed == sum(end - start for start, end in r.removed) for r in actual
    )


@pytest.mark.parametrize("length", [1, 9, 200])
def test_removes_only_repeated_bytes_from_near_duplicates(spark, length):
    rows = generate_near_duplicates(length, 25)
    assert_matches_brute_force(
        remove_repeated_substrings(documents(spark, rows), length), rows, length
    )


def test_matches_can_overlap_but_not_cross_document_boundaries(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=599))
    rows = [
        (1, "x" * 201),
        (2, "y" * 200),
        (3, f"<{passage[:199]}>"),
        (4, f"[{passage[:199]}]"),
        (5, passage[199:299]),
        (6, passage[299:399]),
        (7, passage[199:399]),
        (8, f"({passage[399:]}|{passage[399:]})"),
    ]
    result = remove_repeated_substrings(documents(spark, rows).coalesce(1)).collect()
    assert {r.doc_id: r.text for r in result if r.n_removed} == {1: "", 8: "(|)"}


def test_deduplicates_frequent_passage_across_small_blocks(spark, as_if_large):
    rng = random.Random(1)

    def random_padding():
        return "".join(rng.choices("ab", k=rng.randrange(30)))

    rows = [
        (n, f"{random_padding()}a passage that is everywhere{random_padding()}")
        for n in range(150)
    ]
    assert_matches_brute_force(
        remove_repeated_substrings(documents(spark, rows), 36, block_bytes=200),
        rows,
        36,
    )


def test_periodic_text_produces_few_segments(spark, monkeypatch):
    segment_counts = []
    find_segments = substring_dedup._pieces

    def record_segment_count(*args):
        segment_counts.append((segments_df := find_segments(*args)).count())
        return segments_df

    monkeypatch.setattr(substring_dedup, "_pieces", record_segment_count)
    rows = [
        (-2, "a" * 200_000),
        (-1, f"begin {'word ' * 20_000}end"),
        *((n, "=" * (199 + 37 * n)) for n in range(40)),
    ]
    rows += [(100, f"({'xyz' * 67})"), (101, f"[{'uvw' * 68}]")]
    assert_matches_brute_force(
        remove_repeated_substrings(documents(spark, rows)), rows, 200
    )
    assert sum(segment_counts) < 500


def test_edge_case_rows_and_column_name_collisions(spark):
    result = remove_repeated_substrings(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    )
    assert_matches_brute_force(result, EDGE_CASE_DOCUMENTS, 200)
    assert_passed_through(result, replaced=["removed"])


def test_split_utf8_sequence_decodes_to_replacement_character(spark):
    result = (
        remove_repeated_substrings(documents(spark, [(1, "abcdé"), (2, "abcdè")]), 4)
        .orderBy("doc_id")
        .first()
    )
    assert (result.kept_bytes, result.text) == (b"\xa9", "\ufffd")


def test_sample_corpus(spark, sample_tables, sample_documents):
    reference = brute_force.repeated_substrings(
        [text for _, text in sample_documents], 200
    )
    expected = {
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            sample_documents, reference, strict=True
        )
    }
    assert sorted(
        map(tuple, suffix_array_dedup(spark, sample_tables).collect())
    ) == sorted(expected)
