"""Find tandem repeats and longest common subsequences in sequences of hashable keys."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence


def find_tandem_repeats(
    keys: Sequence[Hashable], period: int
) -> Iterator[tuple[int, int]]:
    """Yield `(start, end)`, left to right, for each run of two or more consecutive copies of `period` keys.

    The first copy always spans an index that is a multiple of the period, so only those indices are checked.
    Scanning all periods therefore takes about n log n steps.
    """
    last_end = 0
    for anchor in range(0, len(keys) - period, period):
        if anchor < last_end or keys[anchor] != keys[anchor + period]:
            continue
        start = stop = anchor
        while start > last_end and keys[start - 1] == keys[start - 1 + period]:
            start -= 1
        while stop + period < len(keys) and keys[stop] == keys[stop + period]:
            stop += 1
        if stop - start >= period:
            last_end = stop + period - (stop - start) % period
            yield start, last_end


def find_longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of a longest common subsequence, using the bit-vector method of Crochemore et al. (2001)."""
    match_masks: dict[Hashable, int] = {}
    for bit, key in enumerate(reversed(right)):
        match_masks[key] = match_masks.get(key, 0) | 1 << bit
    # One bit vector per suffix of `left`, marking the keys of `right` that can be skipped without shortening the LCS.
    rows = [(1 << len(right)) - 1]
    for key in reversed(left):
        matched = rows[-1] & match_masks.get(key, 0)
        rows.append((rows[-1] + matched | rows[-1] - matched) & rows[0])
    i = j = 0
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            yield i, j
            i, j = i + 1, j + 1
        elif rows[len(left) - i] >> (len(right) - 1 - j) & 1:
            j += 1
        else:
            i += 1
