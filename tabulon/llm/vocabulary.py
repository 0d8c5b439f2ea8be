"""Load a byte-level BPE vocabulary from a Hugging Face tokenizers JSON file into NumPy lookup tables."""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np

from tabulon.llm.arrays import sizes_to_offsets, offsets_to_parent_indices
from tabulon.llm.pretokens import classify_code_points

NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Token, merge and character class tables. Memory use depends on the vocabulary file, not the corpus."""

    token_bytes: np.ndarray
    token_offsets: np.ndarray
    byte_ids: np.ndarray
    special_ids: dict[bytes, int]
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    joinable: np.ndarray
    kinds: np.ndarray

    @property
    def size(self) -> int:
        """The number of token ids."""
        return len(self.token_offsets) - 1

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or `NO_MERGE` if the pair has none."""
        pair_keys = left.astype(np.int64) * self.size + right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], NO_MERGE
        )


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible Latin-1 bytes represent themselves; the rest use U+0100 onwards."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)).difference(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or spec.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token.get(flag)
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space or word marks"
        )


def _validate_merge_order(merges: np.ndarray, vocab_size: int) -> None:
    """Check that no merge depends on a token produced by a later merge.

    Merging all occurrences of a pair at once is only correct if no merge can enable one with a lower rank.
    """
    created_at_rank = np.full(vocab_size, -1)
    np.maximum.at(created_at_rank, merges[:, 2], np.arange(len(merges)))
    if (
        created_at_rank[merges[:, :2]].max(axis=1, initial=-1) >= np.arange(len(merges))
    ).any():
        raise ValueError("a merge uses a token that a later merge makes")


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary file. The file only needs to exist on the driver."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_tokenizer_spec(spec)
    token_to_id = spec["model"]["vocab"]
    alphabet = _byte_alphabet()
    special_ids = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    id_to_token = {token_id: token for token, token_id in special_ids.items()}
    id_to_token |= {
        token_id: bytes(map(alphabet.get, token))
        for token, token_id in token_to_id.items()
        if token_id not in id_to_token
    }
    tokens = [
        id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
    ]
    data = np.frombuffer(b"".join(tokens), np.uint8)
    offsets = sizes_to_offsets([len(token) for token in tokens])

    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    merges = np.array(
        [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in merge_pairs
        ],
        np.int64,
    ).reshape(-1, 3)
    _validate_merge_order(merges, len(tokens))
    # Append a sentinel larger than any pair key so that searchsorted always returns a valid index.
    pair_keys = np.append(merges[:, 0] * len(tokens) + merges[:, 1], len(tokens) ** 2)
    pair_ranks = np.argsort(pair_keys).astype(np.int32)

    within_token = np.diff(offsets_to_parent_indices(offsets)) == 0
    joinable = np.zeros((256, 256), bool)
    joinable[data[:-1][within_token], data[1:][within_token]] = True
    return Vocabulary(
        token_bytes=data,
        token_offsets=offsets,
        byte_ids=np.array(
            [token_to_id[char] for char in sorted(alphabet, key=alphabet.get)], np.int32
        ),
        special_ids=special_ids,
        pairs=pair_keys[pair_ranks],
        pair_ranks=pair_ranks,
        merged_ids=merges[:, 2].astype(np.int32),
        joinable=joinable,
        kinds=classify_code_points(),
    )


def load_default_vocabulary(directory: str | None = None) -> Vocabulary:
    """`byte_bpe_50k.json` of a folder, by default the one that the environment variable TOKENIZER_DIR names."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "give the folder of the vocabulary files, or name it in TOKENIZER_DIR"
        )
    return load_vocabulary(os.path.join(directory, "byte_bpe_50k.json"))
