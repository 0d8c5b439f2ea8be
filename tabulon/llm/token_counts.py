"""Count BPE tokens per text without materializing the token id lists."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length

from tabulon.llm.arrays import flatten_bytes, sizes_to_offsets
from tabulon.llm.bpe import find_unmergeable_boundaries
from tabulon.llm.columns import text_or_empty
from tabulon.llm.merging import dictionary_encode_pieces, apply_bpe_merges
from tabulon.llm.pretokens import find_pretoken_boundaries
from tabulon.llm.tasks import BLOCK_SIZE, map_blocks, share
from tabulon.llm.vocabulary import Vocabulary

# BPE takes one iteration per distinct merge, so longer pre-tokens are first split at boundaries no token can span.
_LONG_PRETOKEN_THRESHOLD = 256


def count_block_tokens(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return the token count of each text. BPE runs once per distinct pre-token in the block."""
    data, text_offsets = flatten_bytes(texts)
    boundary_mask = find_pretoken_boundaries(
        data, text_offsets, vocabulary.kinds, vocabulary.special_ids
    )
    sizes = np.diff(np.flatnonzero(boundary_mask))
    if sizes.max(initial=0) > _LONG_PRETOKEN_THRESHOLD:
        boundary_mask[1:-1] |= (
            find_unmergeable_boundaries(data, vocabulary)
            & np.repeat(sizes > _LONG_PRETOKEN_THRESHOLD, sizes)[1:]
        )
    pretokens, codes, offsets = dictionary_encode_pieces(
        data, text_offsets, boundary_mask
    )
    counts = np.zeros(len(pretokens), np.int64)
    for _, pretoken_indices in apply_bpe_merges(pretokens, vocabulary):
        np.add.at(counts, pretoken_indices, 1)
    return np.diff(sizes_to_offsets(counts[codes])[offsets])


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 1024, keep_text: bool = True
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit`, which is true when `n_tokens` exceeds `limit`.

    BOS and EOS tokens are not added, and a special token in the text counts as one token. Rows are processed
    independently, regardless of `doc_id`. Null text has zero tokens, and invalid UTF-8 is counted as U+FFFD.
    """
    get_vocabulary = share(docs.sparkSession, vocabulary)
    counts_df = map_blocks(
        docs.withColumn("n_bytes", octet_length(text_or_empty()).cast("long")),
        lambda texts: [count_block_tokens(texts, get_vocabulary())],
        [make_valid_utf8(text_or_empty())],
        "n_tokens long",
        drop=[] if keep_text else ["text"],
        block_size=2 * BLOCK_SIZE,
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
