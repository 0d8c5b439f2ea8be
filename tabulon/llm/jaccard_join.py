"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Text is split into words on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of
`width`-word shingles. A shorter document forms a single shingle; null text or text without words yields an empty
set, which matches nothing. Shingles are compared by their 64-bit hashes.

Identical sets are deduplicated first. The distinct sets are indexed by signature (see `signatures.py`), and
candidates that share a signature after pruning are verified on their full text (see `overlaps.py`). Rows with the
same `doc_id` form one graph node with the links of all their texts. Rows with a null `doc_id` are never matched.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tabulon.llm import overlaps
from tabulon.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    window_hashes,
    window_minima,
)
from tabulon.llm.columns import pack_passthrough_columns, text_bytes
from tabulon.llm.signatures import N_TIERS, SignatureScheme, reduce_shingles
from tabulon.llm.staging import staged
from tabulon.llm.tasks import blocks, map_blocks, share
from tabulon.llm.words import WHITESPACE, hash_strings, split_words
from tabulon.operators.graphs import connected_components
from tabulon.operators.skew import skew_join
from tabulon.sources.scratch import materialize

_WORD_HASH_BUCKETS = 1 << 20
# Corpus share and count that a shingle's rarest word must reach for the shingle to be frequent or very frequent.
_CLASS_SHARES = (1e-5, 1e-3)
_CLASS_FLOORS = (32, 256)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at least
    `threshold`. `block_docs` controls how many documents are verified at once and does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    block_docs: int = 512

    def __post_init__(self) -> None:
        if self.width < 1 or not 0.5 <= self.threshold <= 1:
            raise ValueError("width must be positive, and threshold between 0.5 and 1")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so that rounding cannot exclude pairs on the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6)


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def _slots(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes.view(np.int64) & (_WORD_HASH_BUCKETS - 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_WORD_HASH_BUCKETS, np.int64)
    for block in blocks(batches):
        words = split_words(block["data"], WHITESPACE)
        np.add.at(
            counts, _slots(hash_strings(words.distinct)), np.bincount(words.codes)
        )
    occupied_slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": occupied_slots, "n": counts[occupied_slots]})


def _collect_word_counts(texts: DataFrame) -> np.ndarray:
    """Collect corpus word counts into a fixed-size hash table.

    The count of a shingle's rarest word is an upper bound on the shingle's frequency.
    """
    partial_counts = texts.select("data").mapInArrow(_count_words, "slot long, n long")
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_WORD_HASH_BUCKETS, np.int64)
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _compute_set_signatures(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, SignatureScheme]:
    """Return each row's `n_shingles`, `set_id` (a hash of its shingle set) and `signatures`, plus the scheme used."""
    counts = _collect_word_counts(texts)
    width = similarity.width
    frequency_cutoffs = np.maximum(
        _CLASS_FLOORS, counts.sum() * np.array(_CLASS_SHARES)
    ).astype(int)
    scheme = SignatureScheme(similarity.exact_threshold, tuple(frequency_cutoffs))
    get_word_counts = share(texts.sparkSession, counts)

    def compute_signatures(data: pa.Array) -> list:
        words = split_words(data, WHITESPACE)
        hashes = words.hashes()
        sizes = []
        set_ids = []
        signatures = []
        shingles_per_doc = reduce_shingles(hashes, words.offsets, width, window_hashes)
        counts_per_doc = reduce_shingles(
            get_word_counts()[_slots(hashes)], words.offsets, width, window_minima
        )
        for shingles, shingle_counts in zip(
            shingles_per_doc, counts_per_doc, strict=True
        ):
            tokens, first_indices = np.unique(shingles, return_index=True)
            sizes.append(len(tokens))
            set_ids.append(xxhash.xxh3_128_digest(tokens.tobytes()))
            signatures.append(scheme.signatures(tokens, shingle_counts[first_indices]))
        return [
            sizes,
            set_ids,
            to_list_array(
                np.concatenate(signatures),
                sizes_to_offsets([len(s) for s in signatures]),
            ),
        ]

    result_schema = "n_shingles long, set_id binary, signatures array<long>"
    return (
        materialize(
            map_blocks(
                texts, compute_signatures, [col("data")], result_schema, drop=["data"]
            )
        ),
        scheme,
    )


@staged
def _candidate_groups(
    distinct_sets: DataFrame, scheme: SignatureScheme, block_docs: int
) -> DataFrame:
    """Return `(group, tier, doc_id, n_blocks)` rows such that every pair of similar sets shares a group.

    Signatures are counted exactly. Each set drops the signatures unique to it, then its `spare` most frequent ones;
    two similar sets always retain their rarest shared signature. Signatures with the same minimum `doc_id` and tier
    are merged into one group, so near-duplicates are compared roughly once rather than once per signature.
    """
    postings = distinct_sets.select("doc_id", explode("signatures").alias("signature"))
    signature_stats = postings.groupBy("signature").agg(
        count("*").alias("n_holders"), F.min("doc_id").alias("first")
    )
    shared_postings = skew_join(
        postings, materialize(signature_stats.filter(col("n_holders") > 1)), "signature"
    )
    frequency_window = Window.partitionBy("doc_id", "tier").orderBy(
        desc("n_holders"), "signature"
    )
    n_spare = get(lit([scheme.spare(tier) for tier in range(N_TIERS)]), "tier")
    members = materialize(
        shared_postings.withColumn("tier", pmod("signature", lit(N_TIERS)).cast("int"))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(col("place") > n_spare)
        .select(xxhash64("first", "tier").alias("group"), "tier", "doc_id")
        .distinct()
    )
    group_sizes = members.groupBy("group").agg(
        count("*").alias("n"),
        overlaps.n_blocks(count("*"), block_docs).alias("n_blocks"),
    )
    return skew_join(
        members, materialize(group_sizes.filter(col("n") > 1).drop("n")), "group"
    )


class _CandidateIndex:
    """Index of a corpus's shingle sets, their representative documents and their candidate groups."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig) -> None:
        self.similarity = similarity
        self.texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("data"))
        self.sets, scheme = _compute_set_signatures(self.texts, similarity)
        self.distinct_sets = materialize(
            self.sets.filter((col("n_shingles") > 0) & isnotnull("doc_id"))
            .groupBy("set_id")
            .agg(
                F.min("doc_id").alias("doc_id"), first("signatures").alias("signatures")
            )
        )
        self.members = _candidate_groups(
            self.distinct_sets, scheme, similarity.block_docs
        )

    def verify(
        self, tiles: DataFrame, select_links: overlaps.LinkSelector
    ) -> DataFrame:
        """Verify the candidates in each tile and return the links chosen by `select_links`."""
        return overlaps.verify_tiles(
            self.texts,
            tiles,
            self.similarity.width,
            self.similarity.exact_threshold,
            select_links,
        )

    def links_through_ids(self) -> DataFrame:
        """Return `(i, j)` pairs linking each `doc_id` with multiple distinct sets to those sets' representatives."""
        doc_sets = self.sets.select("doc_id", "set_id")
        multi_set_docs = (
            doc_sets.groupBy("doc_id")
            .agg((F.min("set_id") != F.max("set_id")).alias("differ"))
            .filter("differ")
        )
        representatives = self.distinct_sets.select("set_id", col("doc_id").alias("j"))
        sets_sharing_id = doc_sets.join(
            multi_set_docs, "doc_id", "left_semi"
        ).distinct()
        return sets_sharing_id.join(representatives, "set_id").selectExpr(
            "doc_id AS i", "j"
        )

    def per_document(self, set_attributes: DataFrame) -> DataFrame:
        """Left join every corpus row with `set_attributes` on `set_id`."""
        return skew_join(
            self.sets.drop("signatures"), materialize(set_attributes), "set_id", "left"
        )


@staged
def _components(links: DataFrame) -> DataFrame:
    return connected_components(links).select(col("node").alias("doc_id"), "component")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )


@staged
def _remaining_tiles(
    members: DataFrame, components: DataFrame, block_docs: int
) -> DataFrame:
    """Build tiles covering all pairs in each group, except those already connected within its largest component."""
    members = materialize(_with_component(members, components))
    component_sizes = members.groupBy("group", "component").count()
    largest_components = component_sizes.groupBy("group").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    annotated_members = skew_join(members, materialize(largest_components), "group")
    return overlaps.assign_covering_tiles(
        materialize(
            annotated_members.withColumn("settled", col("component") == col("largest"))
        ),
        block_docs,
    )


@staged
def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Returns `doc_id`, `n_shingles` and `component_id` (the smallest ID in the component) for each input row.

    A large group of near-duplicates is connected with a linear number of comparisons. Only members left outside its
    largest component are then compared with all other members, so no link that affects the clustering is missed.
    A null `doc_id` has a null component. Other columns are ignored.
    """
    index = _CandidateIndex(docs, similarity)
    links = index.verify(
        overlaps.assign_overlapping_tiles(index.members), overlaps.spanning_links
    ).select("i", "j")
    components = _components(links.union(index.links_through_ids()))
    multi_block_members = index.members.filter(col("n_blocks") > 1)
    if not multi_block_members.isEmpty():
        tiles = _remaining_tiles(multi_block_members, components, similarity.block_docs)
        if not tiles.isEmpty():
            additional_links = index.verify(tiles, overlaps.spanning_links).select(
                "i", "j"
            )
            components = _components(additional_links.union(components))
    set_components = _with_component(index.distinct_sets, components).select(
        "set_id", "component"
    )
    return index.per_document(set_components).select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )


@staged
def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return similar document pairs as `(doc_a, doc_b, jaccard)` rows, where `doc_a < doc_b`.

    Each shingle set is represented by its smallest `doc_id`. Links between different sets are reported between
    representatives, and every other document is paired only with its own representative. The output is quadratic
    in the number of distinct near-duplicates per cluster; use `similarity_classes` if only clusters are needed.
    """
    index = _CandidateIndex(docs, similarity)
    tiles = overlaps.assign_covering_tiles(
        index.members.withColumn("settled", lit(False)), similarity.block_docs
    )
    near_matches = index.verify(tiles, overlaps.every_link).select(
        least("i", "j"), greatest("i", "j"), col("n_common") / col("n_union")
    )
    representatives = index.distinct_sets.select("set_id", col("doc_id").alias("first"))
    exact_matches = index.per_document(representatives).select(
        "first", "doc_id", lit(1.0)
    )
    pairs = (
        near_matches.union(exact_matches)
        .toDF("doc_a", "doc_b", "jaccard")
        .filter(col("doc_a") < col("doc_b"))
    )
    return pairs.groupBy("doc_a", "doc_b").agg(F.max("jaccard").alias("jaccard"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each cluster, breaking ties by descending `text`.

    Documents without words form singleton clusters. All rows with a null `doc_id` are retained.
    """
    clusters = similarity_classes(docs, similarity)
    duplicate_ids = clusters.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    rows = docs.select(col("doc_id").cast("long"), pack_passthrough_columns(docs))
    representatives = rows.filter(isnotnull("doc_id")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    deduplicated = representatives.withColumn("place", row_number).filter(
        col("place") == 1
    )
    return deduplicated.select("row.*").union(
        rows.filter(isnull("doc_id")).select("row.*")
    )
