"""Remove byte spans from texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabulon.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    merge_spans,
    sizes_to_offsets,
    offsets_to_parent_indices,
    to_span_lists,
)

# Zero-based, half-open byte ranges within a text.
SPANS_SCHEMA = "array<struct<begin:int,end:int>>"


def flatten_spans(
    spans: pa.Array, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten span lists into begin and end offsets in the concatenated texts, plus each span's text index."""
    text_indices = offsets_to_parent_indices(
        sizes_to_offsets(pc.list_value_length(spans).fill_null(0).to_numpy())
    )
    begins, ends = (
        field.to_numpy() + text_offsets[text_indices]
        for field in spans.flatten().flatten()
    )
    return begins, ends, text_indices


def cut_out(texts: pa.Array, spans: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Remove each text's spans, returning the merged spans and remaining bytes. A null span list counts as empty."""
    data, offsets = flatten_bytes(texts)
    begins, ends, text_indices = merge_spans(*flatten_spans(spans, offsets))
    segment_lengths = np.diff(
        np.column_stack((begins, ends)).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    cumulative_removed = sizes_to_offsets(ends - begins)[
        np.searchsorted(text_indices, np.arange(len(offsets)))
    ]
    merged_spans = to_span_lists(
        begins - offsets[text_indices],
        ends - offsets[text_indices],
        text_indices,
        len(texts),
    )
    return merged_spans, to_binary_array(kept_bytes, offsets - cumulative_removed)
