"""Bulk byte-pair merging: many pieces step through their merges together in NumPy arrays.

Every piece owns a segment tree over its byte positions. A leaf holds the rank of the pair
that starts there, each inner node the smaller of its two children, with the position as the
tie-break, so the root names the leftmost pair of lowest rank. One merge changes three leaves
and the paths above them.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_NEVER = np.int64(1) << 62
# Cells stepping together: one group's trees stay within a core's cache.
_CELLS = 1 << 17
# Odd multipliers of the successive hash tables of pairs, and the size of each as a power of 2.
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)
_SLOT_BITS = 18


class PairMerger:
    """Merges pieces of bytes under a table of mergeable pairs.

    ``pairs`` yields (left id, right id, rank, merged id); ``byte_ids`` gives the id of each
    single byte. Pairs that collide in one hash table move on to the next; what the last
    table cannot take is kept in a sorted list.
    """

    def __init__(self, byte_ids: Iterable[int], pairs: Iterable[tuple[int, int, int, int]]):
        self.byte_ids = np.array(list(byte_ids), np.int64)
        rows = np.array(list(pairs), np.int64).reshape(-1, 4)
        self.base = int(max(self.byte_ids.max(), rows.max(initial=0))) + 2
        keys, ranks = rows[:, 0] * self.base + rows[:, 1], rows[:, 2]
        self.tables = []
        for multiplier in _MULTIPLIERS:
            slot = self._slot(keys, multiplier)
            held, rank = np.full(1 << _SLOT_BITS, -1), np.full(1 << _SLOT_BITS, _NEVER)
            held[slot] = keys
            placed = held[slot] == keys
            rank[slot[placed]] = ranks[placed]
            self.tables.append((multiplier, held, rank))
            keys, ranks = keys[~placed], ranks[~placed]
        order = np.argsort(keys)
        self.rest = np.append(keys[order], _NEVER), np.append(ranks[order], _NEVER)
        self.merged = np.zeros(int(rows[:, 2].max(initial=0)) + 1, np.int64)
        self.merged[rows[:, 2]] = rows[:, 3]

    @staticmethod
    def _slot(key: np.ndarray, multiplier: int) -> np.ndarray:
        return ((key.view(np.uint64) * np.uint64(multiplier))
                >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or a number above all ranks."""
        key = left * self.base + right
        found = np.full(key.shape, _NEVER)
        for multiplier, held, rank in self.tables:
            slot = self._slot(key, multiplier)
            np.copyto(found, rank.take(slot), where=held.take(slot) == key)
        if self.rest[0].size > 1:
            at = np.searchsorted(self.rest[0], key)
            np.copyto(found, self.rest[1][at], where=self.rest[0][at] == key)
        return found

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece as packed 32-bit integers, in the order given."""
        result = [b""] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        widths = np.maximum(2, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        for width in np.unique(widths[sizes > 0]).tolist():
            members = np.flatnonzero((widths == width) & (sizes > 0))
            step = max(1, _CELLS // width)
            for start in range(0, len(members), step):
                rows = members[start:start + step].tolist()
                for row, ids in zip(rows, self._encode_group([pieces[r] for r in rows], width),
                                    strict=True):
                    result[row] = ids
        return result

    def _encode_group(self, pieces: list[bytes], width: int) -> Iterable[bytes]:
        m, shift = len(pieces), width.bit_length() - 1
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8)
        size = np.fromiter(map(len, pieces), np.int64, m)
        place = np.arange(width)
        # One more column than bytes: it stands for the end of the piece and pairs with nothing.
        ids = np.full((m, width + 1), self.base - 1, np.int64)
        ids[:, :width] = self.byte_ids[raw].reshape(m, width)
        ids[:, :width][place >= size[:, None]] = self.base - 1
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (m, 1))
        before = np.tile(np.arange(-1, width), (m, 1))
        tree = np.full((m, 2 * width), _NEVER, np.int64)
        rank = self._rank(ids[:, :-1], ids[:, 1:])
        tree[:, width:] = np.where(rank < _NEVER, rank * width + place, _NEVER)
        node = width
        while node > 1:
            half = node // 2
            tree[:, half:node] = np.minimum(tree[:, node:2 * node:2], tree[:, node + 1:2 * node:2])
            node = half
        flat_ids, flat_after = ids.reshape(-1), after.reshape(-1)
        flat_before, flat_tree = before.reshape(-1), tree.reshape(-1)
        live = np.flatnonzero(tree[:, 1] < _NEVER)
        while live.size:
            row, top = live * (width + 1), live * (2 * width)
            root = flat_tree.take(top + 1)
            at = root & (width - 1)
            gone = flat_after.take(row + at)
            right = flat_after.take(row + gone)
            left = flat_before.take(row + at)
            new = self.merged.take(root >> shift)
            flat_ids[row + at] = new
            flat_ids[row + gone] = -1
            flat_after[row + at] = right
            flat_before[row + right] = at
            with_left = np.flatnonzero(left >= 0)
            left = left[with_left]
            rank = self._rank(
                np.concatenate([new, flat_ids.take(row[with_left] + left)]),
                np.concatenate([flat_ids.take(row + right), new[with_left]]))
            leaf = np.concatenate([at, left])
            tops = np.concatenate([top, top[with_left]])
            flat_tree[top + width + gone] = _NEVER
            flat_tree[tops + width + leaf] = np.where(rank < _NEVER, (rank << shift) + leaf, _NEVER)
            tops = np.concatenate([tops, top])
            node = np.concatenate([leaf, gone]) + width
            for _ in range(shift):
                node >>= 1
                child = tops + 2 * node
                flat_tree[tops + node] = np.minimum(flat_tree.take(child), flat_tree.take(child + 1))
            live = live[flat_tree.take(top + 1) < _NEVER]
        kept = (ids[:, :width] >= 0) & (place < size[:, None])
        flat = ids[:, :width][kept].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(kept.sum(1))).tolist()
        start = 0
        for end in ends:
            yield flat[start:end]
            start = end
