"""Byte pair encoding (BPE) merges using a bucket priority queue keyed by merge rank.

A pre-token's tokens form a doubly linked list indexed by start byte offset, and each rank's bucket
holds the offsets where that pair starts. A two-level bitmap indexes the buckets: each group bitmap
marks which of its 256 ranks are non-empty, and a summary bitmap marks the non-empty groups. Two
find-first-set operations give the next rank. This avoids quadratic rescanning, so a million-byte
pre-token costs about as much per byte as a short one.
"""

from collections.abc import Mapping
from heapq import heappop, heappush

_TOMBSTONE = -1


def merge_pairs(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Repeatedly merge the leftmost lowest-ranked pair and return the resulting token ids.

    Uses lazy deletion: entries invalidated by a merge stay queued and are skipped when popped.
    Queue operations are inlined because call overhead would exceed the cost of the operations.
    """
    if pretoken in ranks:
        return [ranks[pretoken]]
    size, get_rank = len(pretoken), ranks.get
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    pair_ranks: list[int | None] = [None] * size
    buckets: dict[int, list[int]] = {}
    group_bitmaps: dict[int, int] = {}
    summary_bitmap = 0
    dirty_positions = range(size - 1)
    while True:
        for left in dirty_positions:
            right = next_pos[left]
            rank = get_rank(pretoken[left : next_pos[right]]) if right < size else None
            pair_ranks[left] = rank
            if rank in buckets:
                heappush(buckets[rank], left)
            elif rank is not None:
                buckets[rank] = [left]
                group = rank >> 8
                if group in group_bitmaps:
                    group_bitmaps[group] |= 1 << (rank & 255)
                else:
                    group_bitmaps[group] = 1 << (rank & 255)
                    summary_bitmap |= 1 << group

        while summary_bitmap:
            group = (summary_bitmap & -summary_bitmap).bit_length() - 1
            bitmap = group_bitmaps[group]
            lowest_bit = bitmap & -bitmap
            rank = (group << 8) + lowest_bit.bit_length() - 1
            bucket = buckets[rank]
            left = heappop(bucket)
            if not bucket:
                del buckets[rank]
                if bitmap == lowest_bit:
                    del group_bitmaps[group]
                    summary_bitmap &= summary_bitmap - 1
                else:
                    group_bitmaps[group] = bitmap ^ lowest_bit
            if pair_ranks[left] == rank:
                break
        else:
            token_starts = [
                start for start in range(size) if pair_ranks[start] != _TOMBSTONE
            ]
            return [ranks[pretoken[start : next_pos[start]]] for start in token_starts]

        right = next_pos[left]
        pair_ranks[right] = _TOMBSTONE
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[right]] = left
        dirty_positions = (prev_pos[left], left) if left else (left,)
