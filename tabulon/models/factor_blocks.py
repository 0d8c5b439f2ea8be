"""Executor-side ALS routines for `factorize`. Each task processes one block of rows or columns.

A tile holds the matrix entries that a block shares with one peer block on the other axis. A task reads the records
`(block_id, (peer_id, payload))` of one block: first its tiles, then the chunks of weights or partial sums sent to it.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KEYS_PER_PARCEL = 2**14

# A block's tiles by peer block id, its sorted keys, and a weight matrix with one column per key.
Block = tuple[dict, np.ndarray, np.ndarray]


def _compress_array(array: np.ndarray) -> tuple:
    """Compress an array losslessly. Bytes are grouped by significance so that signs and exponents compress well."""
    if array.dtype.hasobject:
        return array, array.dtype, array.shape
    byte_planes = array.flatten().view(np.uint8).reshape(-1, array.itemsize).T.flatten()
    return pa.compress(byte_planes, "zstd", asbytes=True), array.dtype, array.shape


def _decompress_array(packed: tuple) -> np.ndarray:
    data, dtype, shape = packed
    if dtype.hasobject:
        return data
    byte_planes = np.frombuffer(
        pa.decompress(data, np.prod(shape) * dtype.itemsize, "zstd", asbytes=True),
        np.uint8,
    )
    return (
        byte_planes.reshape(dtype.itemsize, -1).T.flatten().view(dtype).reshape(shape)
    )


def chunk_slices(n_keys: int) -> list[slice]:
    """Return slices that split `n_keys` keys into chunks of at most `_KEYS_PER_PARCEL`."""
    return [
        slice(start, start + _KEYS_PER_PARCEL)
        for start in range(0, n_keys, _KEYS_PER_PARCEL)
    ]


def _distinct_keys(*arrays: np.ndarray) -> np.ndarray:
    keys = np.sort(np.concatenate(arrays))
    return np.append(keys[:1], keys[1:][keys[1:] != keys[:-1]])


def build_tile(
    local_keys: np.ndarray,
    peer_keys: np.ndarray,
    v: np.ndarray,
    hot_local_keys: tuple,
    hot_peer_keys: tuple,
) -> dict:
    """Build a tile from the entries `(local_keys, peer_keys, v)` for the block that owns `local_keys`.

    `sent` lists the keys whose weights are sent to the peer, and `cells` groups entries by the peer chunk they need.
    `lent` holds the entries of hot peer keys. This block pre-aggregates them, so that no single task has to collect
    all entries of a hot key.
    """
    non_hot_indices = np.flatnonzero(~np.isin(local_keys, hot_local_keys))
    is_hot_peer = np.isin(peer_keys, hot_peer_keys)
    chunk_ids, chunk_positions = np.divmod(
        np.unique(peer_keys[non_hot_indices], return_inverse=True)[1], _KEYS_PER_PARCEL
    )
    indices_by_chunk = np.split(
        np.lexsort((local_keys[non_hot_indices], chunk_ids)),
        np.cumsum(np.bincount(chunk_ids))[:-1],
    )
    entries = (
        local_keys[non_hot_indices],
        chunk_positions.astype(np.uint16),
        v[non_hot_indices],
    )
    return {
        "keys": _compress_array(_distinct_keys(local_keys)),
        "sent": _compress_array(_distinct_keys(local_keys[~is_hot_peer])),
        "lent": [
            _compress_array(column[is_hot_peer])
            for column in (local_keys, peer_keys, v)
        ],
        "cells": [
            [_compress_array(column[indices]) for column in entries]
            for indices in indices_by_chunk
        ],
    }


def _read_block_records(
    records: Iterable[tuple],
) -> tuple[dict, np.ndarray | None, Iterable[tuple]]:
    """Return a block's tiles, its keys and a lazy iterator over its incoming chunks."""
    tiles = {}
    keys = None
    remaining = (record for _, record in records)
    for peer_id, payload in remaining:
        if not isinstance(payload, dict):
            return tiles, keys, chain([(peer_id, payload)], remaining)
        tiles[peer_id], tile_keys = payload, _decompress_array(payload["keys"])
        keys = tile_keys if keys is None else _distinct_keys(keys, tile_keys)
    return tiles, keys, ()


def normal_equation_size(rank: int) -> int:
    """Return the number of values in the packed normal equations of one key."""
    return (rank + 1) * (rank + 2) // 2


def _accumulate_normal_equations(
    sums: np.ndarray, key_indices: np.ndarray, factors: np.ndarray, v: np.ndarray
) -> None:
    terms = [*factors, v]
    for total, row, column in zip(
        sums[:-1], *np.triu_indices(len(terms)), strict=False
    ):
        np.add.at(total, key_indices, terms[row] * terms[column])
    np.add.at(sums[-1], key_indices, 1.0)


def solve_normal_equations(sums: np.ndarray, rank: int, penalty: float) -> np.ndarray:
    """Solve the regularized normal equations for the weights of each key.

    Each column of `sums` holds one key's packed dot products of (factors, value), with the entry count in the last row.
    """
    rows, columns = np.triu_indices(rank + 1)
    gram = np.empty((sums.shape[1], rank + 1, rank + 1))
    gram[:, rows, columns] = gram[:, columns, rows] = sums.T
    regularized_gram = gram[:, :rank, :rank] + penalty * sums[
        -1, :, None, None
    ] * np.eye(rank)
    return np.linalg.solve(regularized_gram, gram[:, :rank, rank:])[:, :, 0].T


def restore(records: Iterable[tuple]) -> list[Block]:
    """Rebuild a block from its tiles and a chunk holding its own weights. Return `[]` for an empty block."""
    tiles, keys, chunks = _read_block_records(records)
    return [(tiles, keys, weights) for _, weights in chunks]


def refit(records: Iterable[tuple], rank: int, penalty: float) -> list[Block]:
    """Solve for a block's weights given the chunks from the other axis. Return `[]` for an empty block."""
    tiles, keys, chunks = _read_block_records(records)
    if not tiles:
        return []
    sums = np.zeros((normal_equation_size(rank), len(keys)))
    for peer_id, (chunk_id, packed) in chunks:
        if chunk_id is None:
            hot_keys, partial_sums = packed
            sums[:, np.searchsorted(keys, hot_keys)] += partial_sums
        else:
            local_keys, chunk_positions, v = map(
                _decompress_array, tiles[peer_id]["cells"][chunk_id]
            )
            _accumulate_normal_equations(
                sums,
                np.searchsorted(keys, local_keys),
                _decompress_array(packed).take(chunk_positions, axis=1),
                v,
            )
    return [
        (
            tiles,
            keys,
            np.hstack(
                [
                    solve_normal_equations(sums[:, key_slice], rank, penalty)
                    for key_slice in chunk_slices(len(keys))
                ]
            ),
        )
    ]


def send(block: Block) -> Iterator[tuple]:
    """Yield the chunks for each peer block: one copy of the weights it needs, and partial sums for its hot keys."""
    tiles, keys, weights = block
    for peer_id, tile in tiles.items():
        outgoing_indices = np.searchsorted(keys, _decompress_array(tile["sent"]))
        for chunk_id, key_slice in enumerate(chunk_slices(len(outgoing_indices))):
            yield peer_id, (
                tile["block"],
                (chunk_id, _compress_array(weights[:, outgoing_indices[key_slice]])),
            )
        local_keys, peer_keys, v = map(_decompress_array, tile["lent"])
        if len(v):
            hot_keys, key_indices = np.unique(peer_keys, return_inverse=True)
            partial_sums = np.zeros((normal_equation_size(len(weights)), len(hot_keys)))
            _accumulate_normal_equations(
                partial_sums,
                key_indices,
                weights.take(np.searchsorted(keys, local_keys), axis=1),
                v,
            )
            yield peer_id, (tile["block"], (None, (hot_keys, partial_sums)))
