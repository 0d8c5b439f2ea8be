"""Vectorized pre-tokenization for byte-level BPE.

A pre-token is a run of letters, digits or other non-whitespace characters, with at most one leading space; an
English contraction suffix; a run of whitespace; or a special token. Boundaries are computed per block of texts.
"""

import re
import sys
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tabulon.llm.arrays import concat_ranges, run_start_mask

_LETTER, _DIGIT, _OTHER, _SPACE = range(4)
# Contraction suffixes, matched after an apostrophe that starts a pre-token.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SURROGATES = range(0xD800, 0xE000)


def classify_code_points() -> np.ndarray:
    """Classify every Unicode code point as a letter, digit, whitespace or other character.

    Uses the tokenizers library, since its Unicode version may differ from Python's.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify_char(char: str) -> int:
        probes = {_LETTER: "a", _DIGIT: "0", _OTHER: "!"}
        return next(
            (
                category
                for category, probe in probes.items()
                if len(pre_tokenize(probe + char)) == 1
            ),
            _SPACE,
        )

    categories = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    categories[:128] = [classify_char(chr(code_point)) for code_point in range(128)]
    for chunk_start in range(0, len(categories), len(_SURROGATES)):
        if chunk_start not in _SURROGATES:
            code_points = range(max(chunk_start, 128), chunk_start + len(_SURROGATES))
            for _, (begin, end) in pre_tokenize("".join(map(chr, code_points))):
                categories[code_points.start + begin : code_points.start + end] = (
                    classify_char(chr(code_points[begin]))
                )
    return categories


def find_special_token_spans(
    raw: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return a (begin, end) row for each special token, using leftmost-longest matching within each text."""
    spans = []
    if any(token in raw for token in special_tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            spans += [match.span() for match in pattern.finditer(raw, begin, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_character_boundaries(
    code_points: np.ndarray, categories: np.ndarray, forced: np.ndarray
) -> np.ndarray:
    """Return a per-character mask of pre-token starts, plus the end position. `forced` boundaries are always kept."""
    boundaries = np.append(run_start_mask(categories), True) | forced
    is_space = categories == _SPACE
    # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next pre-token.
    is_last_space = is_space[:-1] & ~is_space[1:] & ~forced[1:-1]
    boundaries[:-2] |= is_last_space
    boundaries[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    apostrophes = np.flatnonzero((code_points == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~forced[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
    return boundaries


def find_pretoken_boundaries(
    data: np.ndarray,
    offsets: np.ndarray,
    categories: np.ndarray,
    special_tokens: Collection[bytes],
) -> np.ndarray:
    """Return a per-byte mask of pre-token starts, plus a final True for the end. Texts must be valid UTF-8."""
    raw = data.tobytes()
    spans = find_special_token_spans(raw, offsets, special_tokens)
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[offsets] = boundaries[spans] = True
    is_char_start = np.append(data >> 6 != 0b10, True)
    code_points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    boundaries[is_char_start] = _find_character_boundaries(
        code_points, categories.take(code_points), boundaries[is_char_start]
    )
    boundaries[concat_ranges(spans[:, 0] + 1, spans[:, 1] - spans[:, 0] - 1)] = False
    return boundaries
