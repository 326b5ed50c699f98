"""Find repeated fixed-length substrings using the Burrows-Wheeler transform (BWT), following Beller, Gog, Ohlebusch
and Schnattinger (2013). The text is treated as cyclic."""

import numpy as np

from filingmill.llm import batches


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` symbols of each suffix.

    Backward search for patterns up to that length does not depend on how longer ties are ordered. Each pass packs
    as many ranks from the previous pass as fit into one integer sort key.
    """
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    sorted_depth = 1
    while True:
        bits = int(ranks.max()).bit_length()
        n_parts = min(63 // bits, -(-depth // sorted_depth))
        keys = ranks
        for part in range(1, n_parts):
            keys = keys << bits | np.roll(ranks, -part * sorted_depth)
        order = np.argsort(keys)
        sorted_depth = sorted_depth * n_parts
        if sorted_depth >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with its predecessor, capped at ``max_lcp``.

    Suffixes that share a prefix form an interval of rows. Level n of a breadth-first search extends the previous
    level's intervals by every preceding symbol. An interval end that has not been seen before has an LCP of exactly
    n, and only those intervals are expanded further. Rows still unresolved at ``max_lcp`` need no more work,
    regardless of the length of their repeats.
    """
    n_rows = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_same_symbol = bwt[symbol_order[1:]] == bwt[symbol_order[:-1]]
    last_to_first, prev_occurrence, next_occurrence = np.empty((3, n_rows), np.int32)
    last_to_first[symbol_order] = np.arange(n_rows)
    prev_occurrence[symbol_order] = np.append(
        -1, np.where(is_same_symbol, symbol_order[:-1], -1)
    )
    next_occurrence[symbol_order] = np.append(
        np.where(is_same_symbol, symbol_order[1:], n_rows), n_rows
    )

    lcp = np.full(n_rows + 1, max_lcp, np.int32)
    lcp[[0, n_rows]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([n_rows], np.int32)
    for level in range(max_lcp):
        widths = ends - starts
        rows = batches.concat_ranges(starts, widths)
        # A symbol's first and last rows in an interval map to the bounds of the extended interval. Extended
        # intervals are disjoint, so sorting starts and ends separately pairs them correctly.
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        starts = np.sort(last_to_first[first_rows])
        ends = np.sort(last_to_first[last_rows]) + 1
        is_new = lcp[ends] == max_lcp
        starts, ends = starts[is_new], ends[is_new]
        lcp[ends] = level
    return lcp[:-1]


def min_owner_per_window(
    data: np.ndarray, offsets: np.ndarray, owners: np.ndarray, window_size: int
) -> np.ndarray:
    """For the ``window_size``-byte window at each position, return the minimum owner of any text that contains it.

    The result is undefined for the last ``window_size - 1`` bytes of a text. Separators prevent matches from
    crossing text boundaries.
    """
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    suffix_array = build_suffix_array(symbols, window_size)
    group_starts = np.flatnonzero(
        build_lcp_array(symbols[suffix_array - 1], window_size) < window_size
    )
    group_min_owners = np.minimum.reduceat(
        np.repeat(owners, np.diff(offsets) + 1)[suffix_array], group_starts
    )
    min_owners = np.empty(len(symbols), owners.dtype)
    min_owners[suffix_array] = np.repeat(
        group_min_owners, np.diff(group_starts, append=len(symbols))
    )
    return min_owners[symbols > 0]
