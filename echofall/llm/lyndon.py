"""Lyndon array construction with Baier's grouping, and run detection from Lyndon roots.

A Lyndon word is lexicographically smaller than all its proper suffixes. In every run, one rotation
of the period is a Lyndon word, called its root. Under either the normal or the reversed alphabet
order, that root is also the longest Lyndon word at each position where it starts in the run (Bannai
et al., 2017). Two Lyndon arrays therefore give the periods of all runs, and each candidate only has
to be extended to find its boundaries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np


def lyndon_array(symbols: Sequence[int]) -> tuple[list[int], list[int]]:
    """Return the length and group id of the longest Lyndon word at each position.

    Equal words share a group id. This is the first phase of Baier's suffix sorting algorithm
    (2016). Positions are grouped by context, initially their symbol, and groups are processed in
    descending order. Once a group is processed, its contexts are final. Each one is appended to the
    context of the nearest preceding unprocessed position, which moves to a new group ranked
    directly above its old one. Symbols are never compared after the initial grouping.
    """
    positions_by_symbol = defaultdict(list)
    for position, symbol in enumerate(symbols):
        positions_by_symbol[symbol].append(position)
    ranks = {symbol: rank for rank, symbol in enumerate(sorted(positions_by_symbol))}
    members = [positions_by_symbol[symbol] for symbol in ranks]
    group_ids = [ranks[s] for s in symbols]
    lengths = [1] * len(symbols)
    prev_unprocessed = list(range(-1, len(symbols)))

    stack = list(range(len(members)))
    subgroups = defaultdict(list)
    while stack:
        # Process subgroups before the group they split from. The earliest split ranks highest.
        if stack[-1] in subgroups:
            stack += reversed(subgroups.pop(stack[-1]))
            continue
        group, extensions = stack.pop(), defaultdict(int)
        for position in members[group]:
            if group_ids[position] == group:
                previous = prev_unprocessed[position + lengths[position]] = (
                    prev_unprocessed[position]
                )
                extensions[previous] += lengths[position]
        extensions.pop(-1, None)
        splits = defaultdict(list)
        for position, extension in extensions.items():
            splits[extension, group_ids[position]].append(position)
        for (extension, old_group), positions in sorted(splits.items(), reverse=True):
            subgroups[old_group].append(len(members))
            for position in positions:
                lengths[position] += extension
                group_ids[position] = len(members)
            members.append(positions)
    return lengths, group_ids


def _find_root_chains(
    lengths: list[int], group_ids: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, period) for each chain of consecutive, equal longest Lyndon words."""
    chain_starts = {}
    for position, period in enumerate(lengths):
        start = chain_starts.pop(position, position)
        end = position + period
        if end < len(lengths) and group_ids[end] == group_ids[position]:
            chain_starts[end] = start
        else:
            yield start, end, period


def _longest_common_extension(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] == right[:min_length], False).argmin())


def find_maximal_runs(
    symbols: np.ndarray, min_length: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each maximal run, sorted by start.

    Runs must span at least ``min_length`` symbols and ``min_repeats`` periods. A chain contains all
    complete roots of a run, so the longest common extension at each end is shorter than one period.
    Chains that cannot reach the required length within that bound are skipped.
    """
    runs = set()
    for sort_keys in (symbols, -symbols):
        for start, end, period in _find_root_chains(*lyndon_array(sort_keys.tolist())):
            required_length = max(min_length, min_repeats * period)
            if end - start + 2 * (period - 1) < required_length:
                continue
            root = symbols[start : start + period]
            run_start = start - _longest_common_extension(
                root[::-1], symbols[:start][::-1]
            )
            length = end + _longest_common_extension(root, symbols[end:]) - run_start
            if length >= required_length:
                runs.add((run_start, period, length))
    return [(start, length, period) for start, period, length in sorted(runs)]
