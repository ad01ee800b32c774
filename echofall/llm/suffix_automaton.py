"""Cross-parsing: greedily split texts into the longest phrases that occur in a reference text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from echofall.llm.text_arrays import byte_lengths

# Texts are split into chunks of this many bytes, and thousands are parsed in one vectorized pass.
# Each chunk's start state is predicted from the preceding warm-up bytes and verified afterwards.
_CHUNK_BYTES = 512
_WARMUP_BYTES = 64


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton, whose paths from state 0 are exactly the reference's substrings."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        max_lengths.append(max_length)
        return len(transitions) - 1

    for byte in reference:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = add_state(
            dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
        )
        suffix_links[last] = suffix_links[target] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions


def build_parser(reference: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the reference's suffix automaton as a byte-to-column map and a flat transition table.

    Each entry is twice the offset of the next state's row, plus one if the byte starts a new phrase.
    Column 0 is reserved for bytes absent from the reference; each counts as its own phrase.
    """
    alphabet = sorted(set(reference))
    column_by_byte = {byte: column for column, byte in enumerate(alphabet, 1)}
    transitions = _build_transitions(reference)
    table = np.zeros((len(transitions), len(alphabet) + 1), np.int32)
    for state, state_transitions in enumerate(transitions):
        for byte, target in state_transitions.items():
            table[state, column_by_byte[byte]] = target
    table *= 2 * table.shape[1]
    table[0] += 1
    columns = np.array([column_by_byte.get(byte, 0) for byte in range(256)], np.int32)
    return columns, np.where(table > 0, table, table[0]).ravel()


def _parse_vectorized(
    bytes_by_step: list[np.ndarray], states: np.ndarray, parser: tuple
) -> np.ndarray:
    """Advance ``states`` in place by one byte per step and return how many phrases each started."""
    columns, table = parser
    counts = np.zeros_like(states)
    for next_bytes in bytes_by_step:
        transitions = table.take(states[: len(next_bytes)] + columns.take(next_bytes))
        counts[: len(transitions)] += transitions & 1
        states[: len(transitions)] = transitions >> 1
    return counts


def _parse_sequential(chunk: np.ndarray, state: int, parser: tuple) -> tuple[int, int]:
    """Parse one chunk and return its end state and the number of phrases that started in it."""
    columns = parser[0]
    table = memoryview(parser[1])
    count = 0
    for column in columns.take(chunk).tolist():
        transition = table[state + column]
        state = transition >> 1
        count = count + (transition & 1)
    return state, count


def count_phrases(
    texts: pa.Array, parsers: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Count the greedy longest matches needed to cover each text, for each parser.

    Greedy parses from different start states converge quickly, so a chunk's predicted start state
    almost always equals the previous chunk's end state. On a mismatch, the chunk is reparsed.
    """
    buffer = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    lengths = byte_lengths(texts)
    chunk_counts = -(-lengths // _CHUNK_BYTES)
    row_ids = np.repeat(np.arange(len(texts)), chunk_counts)
    offsets = (
        np.arange(len(row_ids)) - (np.cumsum(chunk_counts) - chunk_counts)[row_ids]
    ) * _CHUNK_BYTES
    starts = (np.cumsum(lengths) - lengths)[row_ids] + offsets
    sizes = np.minimum(lengths[row_ids] - offsets, _CHUNK_BYTES)
    longest_first = np.argsort(-sizes)
    inverse_order = np.argsort(longest_first)
    sorted_starts = starts[longest_first]
    active_counts = np.searchsorted(-sizes[longest_first], -np.arange(_CHUNK_BYTES))
    bytes_by_step = [
        buffer[step:].take(sorted_starts[:n])
        for step, n in enumerate(active_counts)
        if n
    ]
    continuations = np.flatnonzero(offsets)
    is_continuation = np.append(offsets > 0, False)
    warmup_bytes = [
        buffer.take(starts[continuations] - lookback)
        for lookback in range(_WARMUP_BYTES, 0, -1)
    ]

    phrase_counts = np.zeros((len(texts), len(parsers)))
    for parser_index, parser in enumerate(parsers):
        start_states = np.zeros(len(row_ids), np.int32)
        predicted_states = np.zeros(len(continuations), np.int32)
        _parse_vectorized(warmup_bytes, predicted_states, parser)
        start_states[continuations] = predicted_states
        states = start_states[longest_first]
        counts = _parse_vectorized(bytes_by_step, states, parser)[inverse_order]
        end_states = states[inverse_order]
        for i in continuations[
            predicted_states != end_states[continuations - 1]
        ].tolist():
            while is_continuation[i] and start_states[i] != end_states[i - 1]:
                start_states[i], chunk = (
                    end_states[i - 1],
                    buffer[starts[i] :][: sizes[i]],
                )
                end_states[i], counts[i] = _parse_sequential(
                    chunk, int(start_states[i]), parser
                )
                i += 1
        phrase_counts[:, parser_index] = np.bincount(row_ids, counts, len(texts))
    return phrase_counts
