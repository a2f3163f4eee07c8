"""Find the runs (maximal repetitions) in a sequence using a suffix automaton and link-cut tree accesses.

In the suffix link tree, the path from a prefix to the root contains all of its suffixes. Each state is labeled with
its last end position, and states with equal labels form the preferred paths of a link-cut tree. Each new symbol
relabels one path to the root, visiting amortized O(log n) preferred paths. If the distance to a path's last end
position is at most the length of its longest suffix, the two occurrences touch or overlap and form a square.

There is no other occurrence between the two, so their distance is the square's smallest period. For the same
reason, every run is detected at the end of its second period.
"""

from array import array
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# State 0 is a sentinel, so it can be written to without a null check.
_ROOT = 1


class PeriodicRun(NamedTuple):
    """A span that repeats its first `period` symbols at least twice and cannot be extended in either direction."""

    start: int
    length: int
    period: int


def runs_of(symbols: Sequence[int]) -> Iterator[PeriodicRun]:
    """Yield each run exactly once, with its smallest period, in O(n log n) time."""
    end_by_period: dict[int, int] = {}
    for pos, prev_end, match_length in find_repeated_suffixes(symbols):
        period = pos - prev_end
        if period <= match_length and end_by_period.get(period, 0) <= pos:
            start, end = prev_end + 1 - match_length, pos + 1
            while end < len(symbols) and symbols[end] == symbols[end - period]:
                end += 1
            end_by_period[period] = end
            yield PeriodicRun(start, end - start, period)


def find_repeated_suffixes(symbols: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield (position, previous end, longest match length) for each distinct last end of a prefix's suffixes."""
    parent, max_length, prefix_states = _build_suffix_links(symbols)
    # Each preferred path is a splay tree. Its root stores `last_end`, and the root's `parent` points to the path above.
    left, right, last_end = (array("i", [fill]) * len(parent) for fill in (0, 0, -1))

    def rotate(node: int) -> None:
        parent_node = parent[node]
        grandparent = parent[parent_node]
        if left[grandparent] == parent_node:
            left[grandparent] = node
        elif right[grandparent] == parent_node:
            right[grandparent] = node
        else:
            last_end[node] = last_end[parent_node]
        side, opposite = (left, right) if left[parent_node] == node else (right, left)
        side[parent_node] = inner_child = opposite[node]
        opposite[node] = parent[inner_child] = parent_node
        parent[parent_node], parent[node] = node, grandparent

    def splay(node: int) -> None:
        while left[parent_node := parent[node]] == node or right[parent_node] == node:
            grandparent = parent[parent_node]
            if left[grandparent] == parent_node or right[grandparent] == parent_node:
                rotate(
                    parent_node
                    if (left[grandparent] == parent_node) == (left[parent_node] == node)
                    else node
                )
            rotate(node)

    for pos, state in enumerate(prefix_states):
        path_root = 0
        while state:
            splay(state)
            if (prev_end := last_end[state]) >= 0 and state != _ROOT:
                yield pos, prev_end, max_length[state]
            last_end[right[state]], right[state] = prev_end, path_root
            path_root, state = state, parent[state]
        last_end[path_root] = pos


def _build_suffix_links(symbols: Sequence[int]) -> tuple[array, array, array]:
    """Return each state's suffix link and maximum length, and each prefix's state. Symbols must be non-negative.

    Most states of a repetitive text have one transition, so the first is stored in arrays and the rest in dicts.
    """
    link, max_length, first_symbol, first_target = (
        array("i", [fill]) * (2 * len(symbols) + 2) for fill in (0, 0, -1, 0)
    )
    extra_transitions: dict[int, dict[int, int]] = {}

    def get_transition(state: int, symbol: int) -> int:
        if first_symbol[state] == symbol:
            return first_target[state]
        return (
            extra_transitions[state].get(symbol, 0) if state in extra_transitions else 0
        )

    def set_transition(state: int, symbol: int, target: int) -> None:
        if first_symbol[state] in (-1, symbol):
            first_symbol[state], first_target[state] = symbol, target
        else:
            extra_transitions.setdefault(state, {})[symbol] = target

    prefix_states = array("i")
    current = _ROOT
    num_states = _ROOT
    for symbol in symbols:
        num_states += 1
        state, current = current, num_states
        max_length[current] = max_length[state] + 1
        prefix_states.append(current)
        while state and not (next_state := get_transition(state, symbol)):
            set_transition(state, symbol, current)
            state = link[state]
        if not state:
            link[current] = _ROOT
        elif max_length[next_state] == max_length[state] + 1:
            link[current] = next_state
        else:
            clone = num_states = num_states + 1
            max_length[clone], link[clone] = max_length[state] + 1, link[next_state]
            first_symbol[clone], first_target[clone] = (
                first_symbol[next_state],
                first_target[next_state],
            )
            if next_state in extra_transitions:
                extra_transitions[clone] = extra_transitions[next_state].copy()
            link[next_state] = link[current] = clone
            while state and get_transition(state, symbol) == next_state:
                set_transition(state, symbol, clone)
                state = link[state]
    return link, max_length, prefix_states
