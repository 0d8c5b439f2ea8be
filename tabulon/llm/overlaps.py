"""Verify the pairwise similarity of candidate documents in tiles of bounded size.

Candidate groups are given as `(group, tier, doc_id)` rows. Each group is partitioned into blocks, and each tile
contains one or two blocks. Tiles emit only verified links, never the full set of candidate pairs.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tabulon.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    window_hashes,
)
from tabulon.llm.signatures import reduce_shingles
from tabulon.llm.words import WHITESPACE, split_words
from tabulon.operators.skew import skew_join
from tabulon.sources.scratch import materialize

LinkSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_TOKENS_PER_PRODUCT = 2048
# Highest tier that uses the full block size; each tier above it halves the number of documents per block.
_FULL_BLOCK_TIER = 9


def intersection_sizes(token_lists: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes, with each list's distinct token count on the diagonal."""
    tokens, list_indices = np.concatenate(token_lists), offsets_to_parent_indices(
        sizes_to_offsets([len(tokens) for tokens in token_lists])
    )
    order = np.argsort(tokens, kind="stable")
    is_first = run_start_mask(tokens[order])
    list_indices = list_indices[order]
    is_distinct = is_first | run_start_mask(list_indices)
    is_first = is_first[is_distinct]
    list_indices = list_indices[is_distinct]
    is_shared = ~(is_first & np.roll(is_first, -1))
    columns = np.cumsum(is_first[is_shared]) - 1
    rows = list_indices[is_shared]
    sizes = np.zeros((len(token_lists), len(token_lists)), np.int64)
    for column_offset in range(
        0, np.count_nonzero(is_first[is_shared]), _TOKENS_PER_PRODUCT
    ):
        start, end = np.searchsorted(
            columns, [column_offset, column_offset + _TOKENS_PER_PRODUCT]
        )
        incidence = np.zeros(
            (len(token_lists), columns[end - 1] - column_offset + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - column_offset] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(sizes, np.bincount(list_indices, minlength=len(token_lists)))
    return sizes


def every_link(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each link in a symmetric adjacency matrix once."""
    return np.nonzero(np.triu(linked, 1))


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link the lowest-index node of each connected component to every other node in that component."""
    nodes = np.arange(len(linked))
    roots = np.full(len(linked), -1)
    for node in nodes:
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & (roots < 0))
    return roots[roots != nodes], nodes[roots != nodes]


def n_blocks(n_members: Column, block_docs: int) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold `n_members` members of a group."""
    shrink_factor = F.pow(lit(2), greatest(F.max("tier") - _FULL_BLOCK_TIER, lit(0)))
    return ceil(n_members / greatest(lit(block_docs) / shrink_factor, lit(2))).cast(
        "int"
    )


def _block(count_column: str, seed: int) -> Column:
    return pmod(xxhash64("doc_id", "group", lit(seed)), col(count_column)).cast("int")


def assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to up to two of its group's `n_blocks` tiles, so duplicate clusters connect across tiles.

    Single-block groups are compared exhaustively.
    """
    block_id = explode(
        array_distinct(array(_block("n_blocks", 1), _block("n_blocks", 2)))
    )
    return members.select("doc_id", "group", block_id.alias("low")).withColumn(
        "high", col("low")
    )


def assign_covering_tiles(members: DataFrame, block_docs: int) -> DataFrame:
    """Assign tiles so that every pair of members in a group shares one, unless both members are `settled`."""
    is_settled = col("settled")
    block_counts = members.groupBy("group").agg(
        n_blocks(count_if(~is_settled), block_docs).alias("n_open"),
        n_blocks(count_if(is_settled), block_docs).alias("n_settled"),
    )
    members_with_counts = skew_join(
        members, materialize(block_counts.filter(col("n_open") > 0)), "group"
    )
    block_id = when(is_settled, col("n_open") + _block("n_settled", 0)).otherwise(
        _block("n_open", 0)
    )
    n_paired_blocks = col("n_open") + when(is_settled, 0).otherwise(col("n_settled"))
    block_pairs = members_with_counts.withColumn("own", block_id).withColumn(
        "other", explode(sequence(lit(0), n_paired_blocks - 1))
    )
    return block_pairs.select(
        "doc_id",
        "group",
        least("own", "other").alias("low"),
        greatest("own", "other").alias("high"),
    )


def verify_tiles(
    texts: DataFrame,
    tiles: DataFrame,
    width: int,
    threshold: Fraction,
    choose: LinkSelector,
) -> DataFrame:
    """Find the document pairs in each tile whose Jaccard similarity is at least `threshold`.

    Returns the `(i, j)` pairs that `choose` derives from those links, with shingle counts `n_common` and `n_union`.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        words = split_words(tile["data"].combine_chunks(), WHITESPACE)
        doc_ids = tile["doc_id"].to_numpy()
        n_common = intersection_sizes(
            list(reduce_shingles(words.hashes(), words.offsets, width, window_hashes))
        )
        n_union = np.add.outer(n_common.diagonal(), n_common.diagonal()) - n_common
        i, j = choose(n_common * threshold.denominator >= n_union * threshold.numerator)
        return pa.table(
            {
                "i": doc_ids[i],
                "j": doc_ids[j],
                "n_common": n_common[i, j],
                "n_union": n_union[i, j],
            }
        )

    tile_assignments = tiles.groupBy("doc_id").agg(
        collect_list(struct("group", "low", "high")).alias("places")
    )
    candidate_docs = texts.join(tile_assignments, "doc_id").dropDuplicates(
        ["doc_id", "data"]
    )
    docs_by_tile = candidate_docs.select("doc_id", "data", inline("places")).groupBy(
        "group", "low", "high"
    )
    return docs_by_tile.applyInArrow(
        verify_tile, "i long, j long, n_common long, n_union long"
    ).filter("n_union > 0")
