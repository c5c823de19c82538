"""Byte-pair merging with a heap of pairs and a linked list of symbols.

The heap always gives the pair of lowest rank, leftmost first. Joining it
changes two neighbours only, so a word of n symbols takes O(n log n) steps,
however long it is.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from tripflow.llm.bpe_model import PAIR_BITS

GONE = -1


def merge_with_heap(symbols: list[int], pair_rank: dict[int, int], merged: list[int]) -> int:
    """Merge ``symbols`` in place and return how many merges were made.

    A symbol swallowed by its left neighbour becomes ``GONE``.
    """
    n = len(symbols)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        rank = pair_rank.get(symbols[i] << PAIR_BITS | symbols[i + 1])
        if rank is not None:
            heap.append((rank, i))
    heapify(heap)
    merges = 0
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        # An entry is stale once either side has been merged into something else.
        if j == n or symbols[i] == GONE:
            continue
        if pair_rank.get(symbols[i] << PAIR_BITS | symbols[j]) != rank:
            continue
        merges += 1
        symbols[i], symbols[j] = merged[rank], GONE
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            rank = pair_rank.get(symbols[i] << PAIR_BITS | symbols[k])
            if rank is not None:
                heappush(heap, (rank, i))
        h = before[i]
        if h >= 0:
            rank = pair_rank.get(symbols[h] << PAIR_BITS | symbols[i])
            if rank is not None:
                heappush(heap, (rank, h))
    return merges
