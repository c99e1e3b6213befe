"""Byte-pair encoding (BPE) merges, selected with a segment tree over a piece's byte positions.

In a tree with n leaves, leaf i corresponds to the token that starts at byte i, and holds `rank * n + i` for the pair
of that token and the next. Each internal node holds the minimum of its children, so the root identifies the leftmost
pair with the lowest rank. A merge updates three leaves: those of the pair's two tokens and of its left neighbour.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from linkwake.llm.batches import to_binary_array, to_byte_buffer, lengths_to_offsets

# Sentinel greater than every valid rank, so it also bounds the vocabulary size.
NO_RANK = 1 << 21

_FOREST_WIDTHS = (4, 8, 16, 32, 64)
_FOREST_LEAVES = 1 << 17


class PieceEncoder:
    """Batch BPE encoder that vectorizes over short pieces and encodes the rare long ones individually."""

    def __init__(self, ranks: Mapping[bytes, int], pair_ranks: pd.Series):
        self._ranks = ranks
        self._tokens = pa.array(ranks, pa.large_binary())
        self._ids = np.fromiter(ranks.values(), np.int32)
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        self._pairs = pair_ranks.index
        self._pair_ranks = np.append(pair_ranks.to_numpy(), NO_RANK)

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as little-endian 32-bit integers. Pieces in the vocabulary skip merging."""
        data, offsets = to_byte_buffer(pieces)
        byte_values = np.frombuffer(data + b"\0", np.uint8)
        lengths = np.diff(offsets)
        vocab_indices = (
            pc.index_in(to_binary_array(data, offsets), self._tokens)
            .fill_null(-1)
            .to_numpy()
        )
        piece_indices = [np.flatnonzero(vocab_indices >= 0)]
        encoded = [_pack_tokens(self._ids[vocab_indices[piece_indices[0], None]])]

        length_buckets = np.where(
            vocab_indices < 0, np.searchsorted(_FOREST_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(_FOREST_WIDTHS):
            bucket_members = np.flatnonzero(length_buckets == bucket)
            positions = np.arange(width)
            for batch in np.array_split(
                bucket_members, len(bucket_members) * width // _FOREST_LEAVES + 1
            ):
                tokens = self._byte_ids[
                    byte_values.take(offsets[batch, None] + positions, mode="clip")
                ]
                piece_indices.append(batch)
                encoded.append(
                    _pack_tokens(
                        self._merge_forest(
                            np.where(positions < lengths[batch, None], tokens, NO_RANK)
                        )
                    )
                )

        piece_indices.append(np.flatnonzero(length_buckets == len(_FOREST_WIDTHS)))
        long_ids = (
            merge_pairs(data[offsets[i] : offsets[i + 1]], self._ranks)
            for i in piece_indices[-1]
        )
        encoded.append(
            pa.array(
                [np.array(ids, "<u4").tobytes() for ids in long_ids], pa.large_binary()
            )
        )
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(piece_indices)))

    def _merge_forest(self, rows: np.ndarray) -> np.ndarray:
        """Vectorized `merge_pairs`, one tree per row of byte tokens. NO_RANK marks positions where no token starts."""
        num_rows, n = rows.shape
        # All arrays use a row stride of 2n, so they share row offsets. The padding after a row holds no tokens.
        tokens = np.pad(rows, [(0, 0), (0, n)], constant_values=NO_RANK)
        tree = np.zeros_like(tokens, np.int32)
        tree[:, n:] = self._rank_of(rows, tokens[:, 1 : n + 1]) * n + np.arange(n)
        for node in range(n - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        tokens, tree = tokens.ravel(), tree.ravel()
        next_pos = np.tile(np.arange(1, 2 * n + 1), num_rows)
        prev_pos = np.tile(np.arange(-1, 2 * n - 1).clip(0), num_rows)

        offsets = np.arange(num_rows) * 2 * n
        while len(offsets := offsets[tree[offsets + 1] < NO_RANK * n]):
            rank, start = np.divmod(tree[offsets + 1], n)
            right_start = next_pos[offsets + start]
            end = next_pos[offsets + start] = next_pos[offsets + right_start]
            prev_pos[offsets + end] = start
            tokens[offsets + start], tokens[offsets + right_start] = rank, NO_RANK

            stale = np.stack([prev_pos[offsets + start], start])
            tree[offsets + n + stale] = (
                self._rank_of(
                    tokens[offsets + stale], tokens[offsets + next_pos[offsets + stale]]
                )
                * n
                + stale
            )
            tree[offsets + n + right_start] = NO_RANK * n
            nodes = n + np.vstack([stale, right_start])
            for _ in range(n.bit_length() - 1):
                nodes >>= 1
                children = offsets + 2 * nodes
                tree[offsets + nodes] = np.minimum(tree[children], tree[children + 1])
        return tokens.reshape(num_rows, 2 * n)[:, :n]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer(_pair_key(left, right).ravel())
        ].reshape(left.shape)


def build_pair_ranks(ranks: Mapping[bytes, int]) -> pd.Series:
    """Map each mergeable pair of tokens to the rank of the merged token."""
    splits = (
        (token[:i], token[i:], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
    )
    pairs = {
        _pair_key(ranks[a], ranks[b]): rank
        for a, b, rank in splits
        if a in ranks and b in ranks
    }
    return pd.Series(pairs, dtype=np.int64)


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the token ids of one non-empty piece, in O(n log n) steps for n bytes."""
    n, get_rank = len(piece), ranks.get
    no_pair = NO_RANK * n
    tree = (
        [no_pair] * n
        + [get_rank(piece[i : i + 2], NO_RANK) * n + i for i in range(n - 1)]
        + [no_pair]
    )
    for node in range(n - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    next_pos = list(range(1, n + 2))
    prev_pos = list(range(-1, n))
    while tree[1] < no_pair:
        start = tree[1] % n
        right_start = next_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        _set_leaf(tree, n + right_start, no_pair)
        if start:
            prev_start = prev_pos[start]
            _set_leaf(
                tree,
                n + prev_start,
                get_rank(piece[prev_start:end], NO_RANK) * n + prev_start,
            )
        next_rank = (
            get_rank(piece[start : next_pos[end]], NO_RANK) if end < n else NO_RANK
        )
        _set_leaf(tree, n + start, next_rank * n + start)

    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def _set_leaf(tree: list[int], node: int, value: int) -> None:
    """Update a leaf and propagate the minimum upwards, stopping at the first unchanged node."""
    while node and tree[node] != value:
        tree[node] = value
        if tree[node ^ 1] < value:
            value = tree[node ^ 1]
        node >>= 1


def _pair_key[Ids: (int, np.ndarray)](left: Ids, right: Ids) -> Ids:
    return left * (NO_RANK + 1) + right


def _pack_tokens(tokens: np.ndarray) -> pa.Array:
    is_token = tokens != NO_RANK
    return to_binary_array(
        tokens[is_token].astype("<u4"), 4 * lengths_to_offsets(is_token.sum(axis=1))
    )
