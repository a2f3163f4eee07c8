"""Subword segmentation lattices and the forward-backward algorithm, vectorized over batches of words."""

from collections.abc import Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mashtun.llm.arrays import flat_bytes, parent_indices, to_string_array

# Target chunk size for splitting long words, and the window size used to search for split points.
_CHUNK_BYTES = 128
_SEARCH_BYTES = 1 << 18


class PieceTrie(NamedTuple):
    """A trie stored as sorted edge keys (node * 256 + byte), each edge's target node, and each node's piece id or -1."""

    edges: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    longest: int


class Lattice(NamedTuple):
    """A segmentation lattice with one arc per piece occurrence, from the state before it to the state after it.

    A word of n bytes has n + 1 states, from `first` to `last`.
    """

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    words: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_piece_trie(pieces: Sequence[bytes]) -> PieceTrie:
    """Build a trie from a vocabulary, which must contain all 256 single bytes so that any word can be segmented."""
    if sum(len(piece) == 1 for piece in set(pieces)) < 256:
        raise ValueError("the vocabulary must have a piece for every single byte")
    children, terminals = {}, {}
    for piece_id, piece in enumerate(pieces):
        node = 0
        for byte in piece:
            node = children.setdefault(node * 256 + byte, len(children) + 1)
        terminals[node] = piece_id
    edges = sorted(children)
    node_piece_ids = [terminals.get(node, -1) for node in range(len(children) + 1)]
    targets = np.array([children[edge] for edge in edges])
    return PieceTrie(
        np.array(edges),
        targets,
        np.array(node_piece_ids, np.int32),
        max(map(len, pieces)),
    )


def split_independent_chunks(
    words: pa.Array, trie: PieceTrie
) -> tuple[pa.Array, np.ndarray]:
    """Split long words at positions that no piece spans. Return the chunks and each word's offsets into them.

    Every segmentation breaks at these positions, so a word's probability is exactly the product over its chunks.
    """
    data, offsets = flat_bytes(words)
    split_points = [offsets]
    for word in np.flatnonzero(np.diff(offsets) > 2 * _CHUNK_BYTES):
        for start in range(offsets[word], offsets[word + 1], _SEARCH_BYTES):
            end = min(start + _SEARCH_BYTES, offsets[word + 1])
            first, last = max(start - trie.longest, offsets[word]), min(
                end + trie.longest, offsets[word + 1]
            )
            arcs = build_lattice(pa.array([data[first:last].tobytes()]), trie)
            opened, closed = (
                np.bincount(states, minlength=last - first + 1)
                for states in (arcs.sources + 1, arcs.targets)
            )
            is_boundary = np.cumsum(opened - closed)[start - first : end - first] == 0
            candidates = start + np.flatnonzero(
                is_boundary & ((data[start:end] & 0xC0) != 0x80)
            )
            split_points.append(
                candidates[np.diff(candidates // _CHUNK_BYTES, prepend=-1) > 0]
            )
    chunk_offsets = (
        np.unique(np.concatenate(split_points)) if split_points[1:] else offsets
    )
    return to_string_array(data, chunk_offsets), np.searchsorted(chunk_offsets, offsets)


def build_lattice(words: pa.Array, trie: PieceTrie) -> Lattice:
    """Build the lattice with a vectorized trie traversal from every byte position of every word."""
    data, offsets = flat_bytes(words)
    word_ids = parent_indices(offsets).astype(np.int32)
    starts = np.arange(len(data), dtype=np.int32)
    nodes = np.zeros(len(data), np.int64)
    arcs = []
    for length in count(1):
        edges = nodes * 256 + data[starts + length - 1]
        edge_indices = np.minimum(
            np.searchsorted(trie.edges, edges), len(trie.edges) - 1
        )
        has_edge = trie.edges[edge_indices] == edges
        starts = starts[has_edge]
        nodes = trie.targets[edge_indices[has_edge]]
        pieces = trie.pieces[nodes]
        matches = starts[pieces >= 0]
        arcs.append(
            (
                matches + word_ids[matches],
                matches + word_ids[matches] + length,
                pieces[pieces >= 0],
                word_ids[matches],
            )
        )
        can_extend = starts + length < offsets[1:][word_ids[starts]]
        starts = starts[can_extend]
        nodes = nodes[can_extend]
        if len(starts) == 0:
            break
    state_shifts = np.arange(len(words))
    return Lattice(
        *map(np.concatenate, zip(*arcs)),
        offsets[:-1] + state_shifts,
        offsets[1:] + state_shifts
    )


def forward(
    lattice: Lattice, log_probabilities: np.ndarray, seeds: np.ndarray | None = None
) -> np.ndarray:
    """Return each state's forward log probability, marginalized over all segmentations of the prefix ending there.

    `log_probabilities` has one row per piece, and the result has the same columns. Paths start at each word's first
    state or, if `seeds` is given, at every state with those initial log probabilities. `seeds` is modified in place.
    """
    steps = lattice.targets - lattice.first[lattice.words]
    return _sweep(
        lattice, lattice.sources, lattice.targets, steps, log_probabilities, seeds
    )


def backward(
    lattice: Lattice, log_probabilities: np.ndarray, seeds: np.ndarray | None = None
) -> np.ndarray:
    """Return each state's backward log probability: like `forward`, but for the suffix starting at that state."""
    steps = lattice.last[lattice.words] - lattice.sources
    return _sweep(
        lattice, lattice.targets, lattice.sources, steps, log_probabilities, seeds
    )


def expected_uses(
    lattice: Lattice, log_probabilities: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count over all segmentations, given the word frequencies in `weights`."""
    # Make the column contiguous, since a strided one would be copied in full at every step of a sweep.
    column = log_probabilities[:, None].copy()
    log_alpha = forward(lattice, column)[:, 0]
    log_beta = backward(lattice, column)[:, 0]
    arc_log_probs = (
        log_alpha[lattice.sources]
        + log_probabilities[lattice.pieces]
        + log_beta[lattice.targets]
    )
    arc_counts = (
        np.exp(arc_log_probs - log_alpha[lattice.last][lattice.words])
        * weights[lattice.words]
    )
    return np.bincount(lattice.pieces, arc_counts, len(log_probabilities))


def _sweep(
    lattice: Lattice,
    sources: np.ndarray,
    targets: np.ndarray,
    steps: np.ndarray,
    log_probabilities: np.ndarray,
    seeds: np.ndarray | None,
) -> np.ndarray:
    """Compute state log probabilities in order of increasing distance from the word boundary."""
    num_states = len(lattice.last) and lattice.last[-1] + 1
    totals = (
        np.zeros((num_states, log_probabilities.shape[1])) if seeds is None else seeds
    )
    order = np.argsort(steps * len(totals) + targets)
    sources = sources[order]
    targets = targets[order]
    pieces = lattice.pieces[order]
    steps = steps[order]
    group_starts = np.flatnonzero(np.diff(targets, prepend=-1))
    arc_offsets = np.append(group_starts, len(targets))
    for low, high in pairwise(
        [*np.flatnonzero(np.diff(steps[group_starts], prepend=0)), len(group_starts)]
    ):
        arcs = slice(arc_offsets[low], arc_offsets[high])
        groups = group_starts[low:high] - arc_offsets[low]
        path_log_probs = totals.take(sources[arcs], axis=0) + log_probabilities.take(
            pieces[arcs], axis=0
        )
        states = targets[group_starts[low:high]]
        incoming_log_probs = np.logaddexp.reduceat(path_log_probs, groups)
        totals[states] = (
            incoming_log_probs
            if seeds is None
            else np.logaddexp(incoming_log_probs, totals[states])
        )
    return totals
