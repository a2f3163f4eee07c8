"""Exact forward-backward sums for a long word with no safe split point, such as a gene sequence or a repeated letter.

The word is split into blocks, each holding the arcs that end in it. If no piece in the word is longer than `width`,
the sums at a block's last `width` states are a linear function of those at the `width` states before it. These
transfer matrices are computed for many blocks at once; only their product is computed sequentially.
"""

import numpy as np
import pyarrow as pa

from mashtun.llm.arrays import distinct
from mashtun.llm.lattice import Lattice, PieceTrie, backward, build_lattice, forward

BLOCK_BYTES = 256


class BlockedWord:
    """A non-empty word processed in blocks, with only about `batch_bytes` materialized as a lattice at a time."""

    def __init__(self, word: bytes, trie: PieceTrie, batch_bytes: int):
        self._trie = trie
        self._width = _max_piece_length(word, trie, batch_bytes)
        # Pad so the first block has the same shape as the others. No segmentation starts in the padding.
        self._padded = bytes(self._width - 1) + word
        self._last_state_only = np.append(np.full(self._width - 1, -np.inf), 0)[:, None]
        starts = range(0, len(word), BLOCK_BYTES)
        blocks_per_batch = max(batch_bytes // BLOCK_BYTES, 1)
        self._batches = [
            starts[i : i + blocks_per_batch]
            for i in range(0, len(starts), blocks_per_batch)
        ]

    def log_likelihood(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the marginal log-likelihood over all segmentations, for each column of `log_probs`."""
        sums = self._last_state_only
        for batch in self._batches:
            sums = _apply_transfer_matrices(sums, self._transfers(batch, log_probs))[-1]
        return sums[-1]

    def expected_uses(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece over all segmentations."""
        weights = log_probs[:, None].copy()
        sums = self._last_state_only
        checkpoints = []
        for batch in self._batches:
            *entry_sums, sums = _apply_transfer_matrices(
                sums, self._transfers(batch, weights)
            )
            checkpoints.append(np.array(entry_sums))
        log_marginal = sums[-1, 0]
        sums = self._last_state_only
        counts = np.zeros(len(log_probs))
        for batch in reversed(self._batches):
            *exit_sums, sums = _apply_transfer_matrices(
                sums,
                [
                    matrix.swapaxes(0, 1)
                    for matrix in self._transfers(batch, weights)[::-1]
                ],
            )
            lattice, entries, exits = self._lattice(self._blocks(batch))
            alpha = forward(
                lattice, weights, _build_seeds(lattice, entries, checkpoints.pop())
            )[lattice.sources, 0]
            beta = backward(
                lattice,
                weights,
                _build_seeds(lattice, exits, np.array(exit_sums[::-1])),
            )[lattice.targets, 0]
            posteriors = np.exp(alpha + log_probs[lattice.pieces] + beta - log_marginal)
            counts += np.bincount(lattice.pieces, posteriors, len(counts))
        return counts

    def _blocks(self, starts: range) -> pa.Array:
        return pa.array(
            [
                self._padded[start : start + self._width - 1 + BLOCK_BYTES]
                for start in starts
            ]
        )

    def _lattice(self, blocks: pa.Array) -> tuple[Lattice, np.ndarray, np.ndarray]:
        """Return the lattice of arcs that end in the blocks, along with each block's entry and exit states."""
        lattice = build_lattice(blocks, self._trie)
        offsets = np.arange(self._width)
        ends_in_block = lattice.targets - lattice.first[lattice.words] >= self._width
        arcs = (
            values[ends_in_block]
            for values in (
                lattice.sources,
                lattice.targets,
                lattice.pieces,
                lattice.words,
            )
        )
        entries = lattice.first[:, None] + offsets
        exits = lattice.last[:, None] - offsets[::-1]
        return Lattice(*arcs, lattice.first, lattice.last), entries, exits

    def _transfers(self, starts: range, log_probs: np.ndarray) -> list[np.ndarray]:
        """Return each block's transfer matrix, indexed by exit, entry and column. Identical blocks share a matrix."""
        blocks, block_indices = distinct(self._blocks(starts))
        (lattice, entries, exits), log_one = self._lattice(blocks), np.zeros(
            log_probs.shape[1]
        )
        by_entry = [
            forward(lattice, log_probs, _build_seeds(lattice, entry, log_one))[exits]
            for entry in entries.T
        ]
        matrices = np.stack(by_entry, axis=2)
        return [matrices[index] for index in block_indices]


def _max_piece_length(word: bytes, trie: PieceTrie, batch_bytes: int) -> int:
    windows = (
        word[start : start + batch_bytes + trie.longest]
        for start in range(0, len(word), batch_bytes)
    )
    lattices = (build_lattice(pa.array([window]), trie) for window in windows)
    return max(int((lattice.targets - lattice.sources).max()) for lattice in lattices)


def _build_seeds(lattice: Lattice, states: np.ndarray, sums: np.ndarray) -> np.ndarray:
    seeds = np.full((lattice.last[-1] + 1, sums.shape[-1]), -np.inf)
    seeds[states] = sums
    return seeds


def _apply_transfer_matrices(
    sums: np.ndarray, matrices: list[np.ndarray]
) -> list[np.ndarray]:
    """Apply the matrices in order in log space, returning the initial sums and the result of each step."""
    results = [sums]
    for matrix in matrices:
        results.append(np.logaddexp.reduce(matrix + results[-1], axis=1))
    return results
