import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tabulon.llm import overlaps
from tabulon.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from tabulon.llm.queries import ngram_jaccard_join
from tabulon.llm.signatures import N_TIERS, SignatureScheme
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_passed_through,
    documents,
    apply_random_edits,
    generate_near_duplicates,
    random_words,
    with_clashing_columns,
)


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "9/10", "1"])
def test_sets_at_threshold_share_more_signatures_than_can_be_pruned(threshold):
    rng = np.random.default_rng(0)
    scheme = SignatureScheme(Fraction(threshold), (10, 20))
    for n_union in [*range(1, 70), *rng.integers(70, 600, 60).tolist()]:
        for low, high in [(1, 10), (1, 31), (9, 31), (11, 20), (11, 31), (21, 31)]:
            tokens = np.sort(rng.integers(0, 2**64, n_union, np.uint64))
            doc_freqs = rng.integers(low, high, n_union)
            # Make the sets differ in their rarest tokens, the worst case for prefix filtering.
            differing = np.argsort(doc_freqs, kind="stable")[
                : int(n_union * (1 - scheme.threshold))
            ]
            split = rng.integers(len(differing) + 1)
            a, b = (
                np.delete(np.arange(n_union), missing)
                for missing in np.split(rng.permutation(differing), [split])
            )
            shared = np.intersect1d(
                *(
                    scheme.signatures(tokens[indices], doc_freqs[indices])
                    for indices in (a, b)
                )
            )
            tier = min(len(a), len(b)).bit_length() - 1
            assert np.count_nonzero(shared % N_TIERS == tier) > scheme.spare(tier)


def test_combining_frequent_tokens_reduces_candidate_pairs():
    rng = np.random.default_rng(0)
    scheme = SignatureScheme(Fraction(9, 10), (10, 20))
    universe = rng.integers(0, 2**64, 2000, np.uint64)
    token_sets = [np.sort(rng.choice(universe, 200, replace=False)) for _ in range(100)]

    def count_candidate_pairs(doc_freq):
        counts = Counter(
            s
            for tokens in token_sets
            for s in scheme.signatures(tokens, np.full(200, doc_freq)).tolist()
        )
        return sum(n * (n - 1) // 2 for n in counts.values())

    assert (
        count_candidate_pairs(30)
        < count_candidate_pairs(15) / 2
        < count_candidate_pairs(1) / 4
    )


def expected_clusters(rows, width, threshold):
    component_ids = brute_force.connected_components(
        brute_force.find_jaccard_pairs(rows, width, threshold)
    )
    return Counter(
        (n, len(brute_force.shingles(text, width)), component_ids.get(n, n))
        for n, text in rows
    )


@pytest.mark.parametrize(
    ("width", "threshold", "n_words"), [(3, 0.9, 5000), (5, 0.8, 5000), (2, 0.5, 12)]
)
def test_clusters_match_brute_force(spark, width, threshold, n_words):
    rows = generate_near_duplicates(width, 60, n_words)
    actual = similarity_classes(
        documents(spark, rows), SimilarityConfig(width, threshold)
    ).collect()
    assert Counter(map(tuple, actual)) == expected_clusters(rows, width, threshold)


def test_finds_cross_block_edges_in_large_sparse_group(spark, as_if_large):
    rng = random.Random(2)
    words = random_words(rng, 100)
    rows = [
        (n, " ".join(apply_random_edits(rng, words, rng.randrange(2, 7))))
        for n in range(90)
    ]
    actual = similarity_classes(
        documents(spark, rows), SimilarityConfig(3, 0.85, block_docs=4)
    ).collect()
    assert Counter(map(tuple, actual)) == expected_clusters(rows, 3, 0.85)


def test_verification_scales_linearly_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    words = random_words(random.Random(3), 200)
    rows = [(n, " ".join([*words, f"own{n}"])) for n in range(1500)]
    tile_row_counts = []
    verify_tiles = overlaps.verify_tiles

    def verify_tiles_spy(texts, tiles, *args):
        tile_row_counts.append(tiles.count())
        return verify_tiles(texts, tiles, *args)

    monkeypatch.setattr(overlaps, "verify_tiles", verify_tiles_spy)
    actual = similarity_classes(
        documents(spark, rows), SimilarityConfig(block_docs=20)
    ).collect()
    assert {row.component_id for row in actual} == {0}
    assert sum(tile_row_counts) < 5 * len(rows)


def test_similar_pairs_include_all_edges_between_distinct_sets(spark):
    rows = generate_near_duplicates(4, 40)
    sets = {n: brute_force.shingles(text, 3) for n, text in rows}
    edges = brute_force.find_jaccard_pairs(rows, 3, 0.8)
    min_ids = {tokens: n for n, tokens in reversed(sets.items())}
    expected = {
        (a, b): j
        for (a, b), j in edges.items()
        if a == min_ids[sets[a]] and (j == 1 or b == min_ids[sets[b]])
    }
    actual = similar_pairs(
        documents(spark, rows), SimilarityConfig(3, 0.8, block_docs=2)
    ).collect()
    assert {(row.doc_a, row.doc_b): row.jaccard for row in actual} == expected


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    words = [f"w{n}" for n in range(12)]
    rows = [
        (1, " ".join(words)),
        (2, "\t".join(words[:11]).upper()),
        (3, " ".join(words[2:])),
        (4, "É"),
        (5, "é"),
    ]
    actual = similarity_classes(
        documents(spark, rows), SimilarityConfig(3, 0.9)
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
    }


def test_duplicate_id_merges_clusters_of_both_texts(spark):
    rows = [(1, "first"), (2, "first"), (2, "second"), (3, "second"), (4, "third")]
    assert Counter(
        map(tuple, similarity_classes(documents(spark, rows)).collect())
    ) == expected_clusters(rows, 5, 0.8)


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    assert Counter(map(tuple, similarity_classes(docs).collect())) == expected_clusters(
        EDGE_CASE_DOCUMENTS, 5, 0.8
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 3, 4, 5, 7, None, None, -(2**63)]
    )
    assert_passed_through(deduplicated_df)


def test_sample_corpus(spark, sample_tables, sample_documents):
    actual = ngram_jaccard_join(spark, sample_tables).collect()
    assert Counter(map(tuple, actual)) == expected_clusters(sample_documents, 3, 0.9)
