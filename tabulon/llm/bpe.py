"""Byte-level BPE encoding and decoding that produces the same ids as the `tokenizers` library.

Two adjacent bytes can never be merged unless the pair occurs in some vocabulary token, so any other pair marks a
guaranteed token boundary. Texts are split at these boundaries and at pre-token boundaries. Each distinct fragment
is encoded independently, once per block, and the resulting ids are concatenated.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tabulon.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from tabulon.llm.columns import text_or_empty
from tabulon.llm.merging import dictionary_encode_pieces, apply_bpe_merges
from tabulon.llm.pretokens import find_pretoken_boundaries
from tabulon.llm.tasks import BLOCK_SIZE, map_blocks, share
from tabulon.llm.vocabulary import Vocabulary


def find_unmergeable_boundaries(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return a boolean mask of the adjacent byte pairs that do not occur in any vocabulary token."""
    return ~vocabulary.joinable.take(data[:-1].astype(np.uint16) << 8 | data[1:])


def _encode_fragments(
    fragments: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all fragments and their offsets."""
    empty = np.empty(0, np.int32)
    ids, parent_indices = map(
        np.concatenate,
        zip((empty, empty), *apply_bpe_merges(fragments, vocabulary), strict=True),
    )
    return ids[np.argsort(parent_indices, kind="stable")], sizes_to_offsets(
        np.bincount(parent_indices, minlength=len(fragments))
    )


def encode_block(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each text as a list of token ids."""
    data, byte_offsets = flatten_bytes(texts)
    boundary_mask = find_pretoken_boundaries(
        data, byte_offsets, vocabulary.kinds, vocabulary.special_ids
    )
    boundary_mask[1:-1] |= find_unmergeable_boundaries(data, vocabulary)
    fragments, codes, text_offsets = dictionary_encode_pieces(
        data, byte_offsets, boundary_mask
    )
    ids, id_offsets = _encode_fragments(fragments, vocabulary)
    sizes = np.diff(id_offsets)[codes]
    return to_list_array(
        ids[concat_ranges(id_offsets[codes], sizes)],
        sizes_to_offsets(sizes)[text_offsets],
    )


def decode_block(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to text."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    in_vocabulary = (ids >= 0) & (ids < vocabulary.size)
    tokens = to_binary_array(vocabulary.token_bytes, vocabulary.token_offsets)
    data, token_offsets = flatten_bytes(tokens.take(ids[in_vocabulary]))
    list_offsets = sizes_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    byte_strings = to_binary_array(
        data, token_offsets[sizes_to_offsets(in_vocabulary)[list_offsets]]
    )
    return pa.array(
        [raw.decode(errors="replace") for raw in byte_strings.to_pylist()], pa.string()
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Replace `text` with its token `ids`. If `decode_again` is set, also add the round-tripped text as `decoded`.

    No BOS or EOS token is added, nothing is truncated, and special token strings in the text map to their token
    ids. Rows are encoded independently, regardless of `doc_id`. Null text produces no ids, and invalid UTF-8 is
    encoded as U+FFFD.
    """
    get_vocabulary = share(docs.sparkSession, vocabulary)

    def encode_texts(texts: pa.Array) -> list[pa.Array]:
        ids = encode_block(texts, get_vocabulary())
        return [ids, decode_block(ids, get_vocabulary())] if decode_again else [ids]

    output_schema = (
        "ids array<int>, decoded string" if decode_again else "ids array<int>"
    )
    return map_blocks(
        docs,
        encode_texts,
        [make_valid_utf8(text_or_empty())],
        output_schema,
        ["text"],
        2 * BLOCK_SIZE,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `ids` with the decoded `text`, including special tokens.

    A null list decodes to an empty string, null and out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    get_vocabulary = share(encoded_df.sparkSession, vocabulary)
    return map_blocks(
        encoded_df,
        lambda ids: [decode_block(ids, get_vocabulary())],
        [col("ids")],
        "text string",
        ["ids"],
    )
