"""Task-local step of the epsilon grid order join, which joins two sorted blocks of vectors."""

import math
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mashtun.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    segment_sums,
    union_components,
)

LEAF_ROWS = 256

# Upper bound on the rounding error in a cosine or a squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-9
_FLOAT32_EPSILON = float(np.finfo(np.float32).eps)


def max_squared_distance(threshold: float) -> float:
    """Return an upper bound on the squared distance between unit vectors whose cosine meets the threshold."""
    return 2 - 2 * threshold + _ROUNDING_TOLERANCE


def to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Normalize valid vectors of any length, then truncate or zero-pad to `width`, which never increases distances."""
    bounds = sizes_to_offsets(pc.list_value_length(vectors).to_numpy())
    values = _rescale_vectors(vectors, bounds)
    row_indices = parent_indices(bounds)
    col_indices = np.arange(len(values)) - bounds[row_indices]
    matrix = np.zeros((len(vectors), width))
    within_width = col_indices < width
    matrix[row_indices[within_width], col_indices[within_width]] = values[within_width]
    return matrix / np.sqrt(segment_sums(values * values, bounds))[:, None]


def _rescale_vectors(vectors: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Flatten the vectors, scaling each by a power of two so that squares cannot overflow and cosines are unchanged."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), bounds[:-1]))
    return np.ldexp(values, -np.repeat(exponents, np.diff(bounds)))


class _Interval:
    """Consecutive vectors in grid order, with their bounding sphere and the bounding box of their projections."""

    def __init__(self, points: np.ndarray, unit_vectors: np.ndarray, rows: np.ndarray):
        self._points = points
        self._units = unit_vectors
        self.rows = rows
        self.size = len(rows)
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)

    def cut(self, split_index: int) -> tuple[Self, Self]:
        sides = slice(split_index), slice(split_index, None)
        return tuple(
            _Interval(self._points[side], self._units[side], self.rows[side])
            for side in sides
        )

    @cached_property
    def halves(self) -> tuple[Self, Self]:
        return self.cut(self.size // 2)

    @cached_property
    def centre(self) -> np.ndarray:
        return self._units.mean(axis=0)

    @cached_property
    def radius(self) -> float:
        return math.sqrt(
            1
            - 2 * (self._units @ self.centre).min()
            + self.centre @ self.centre
            + _ROUNDING_TOLERANCE
        )

    def squared_gap(self, other: Self) -> float:
        gaps = np.maximum(np.maximum(self.low - other.high, other.low - self.high), 0)
        return gaps @ gaps

    def is_wholly_within(self, distance: float, other: Self) -> bool:
        """Return whether the bounding spheres guarantee that all pairs across the intervals are closer than `distance`."""
        slack = distance - self.radius - other.radius
        return slack > 0 and np.linalg.norm(self.centre - other.centre) < slack


class BlockJoin:
    """Similarity join of equal-length vectors that tracks link counts and a union-find forest instead of storing pairs.

    `points` holds the projections onto orthonormal axes and `row_counts` the number of rows each vector represents.
    After `join`, `links` holds each vector's linked row count and `roots` the first vector in its component. `compared`
    counts the pairs checked individually, and `computed` those that needed more than their projections.
    """

    def __init__(
        self,
        vectors: pa.Array,
        points: np.ndarray,
        row_counts: np.ndarray,
        threshold: float,
    ):
        bounds = sizes_to_offsets(pc.list_value_length(vectors).to_numpy())
        self._values = _rescale_vectors(vectors, bounds).reshape(len(vectors), -1)
        self._units = self._values / np.linalg.norm(self._values, axis=1, keepdims=True)
        self._rough_units = self._units.astype(np.float32)
        # The residuals orthogonal to the axes contribute at most the product of their norms to a cosine.
        residual_norms = np.sqrt(
            1 + _ROUNDING_TOLERANCE - (points * points).sum(axis=1)
        )
        self._sketches = np.column_stack([points, residual_norms]).astype(np.float32)
        self._points = points
        self._copies = row_counts
        self._threshold = threshold
        self._sure_reach = math.sqrt(max(2 - 2 * threshold - _ROUNDING_TOLERANCE, 0))
        self.links = np.zeros(len(vectors), np.int64)
        self.roots = np.arange(len(vectors))
        self.compared = self.computed = 0

    def join(self, split_index: int) -> None:
        """Join the vectors before `split_index` with the remaining vectors, or self-join them if none remain."""
        full_interval = _Interval(self._points, self._units, np.arange(len(self.links)))
        self._join(
            *(
                full_interval.cut(split_index)
                if split_index < full_interval.size
                else (full_interval, full_interval)
            )
        )

    def _join(self, left: _Interval, right: _Interval) -> None:
        if left.squared_gap(right) > max_squared_distance(self._threshold):
            return
        if left.is_wholly_within(self._sure_reach, right):
            self._link_all(left.rows, right.rows)
        elif max(left.size, right.size) <= LEAF_ROWS:
            self._compare(left.rows, right.rows)
        elif left is right:
            first_half, second_half = left.halves
            for pair in (
                (first_half, first_half),
                (first_half, second_half),
                (second_half, second_half),
            ):
                self._join(*pair)
        else:
            shorter, longer = sorted((left, right), key=lambda interval: interval.size)
            for half in longer.halves:
                self._join(shorter, half)

    def _link_all(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Link all pairs in a cluster of near duplicates with one step per vector rather than per pair."""
        self.links[left_rows] += self._copies[right_rows].sum()
        self.links[right_rows] += (
            -self._copies[right_rows]
            if left_rows is right_rows
            else self._copies[left_rows].sum()
        )
        members = np.concatenate([left_rows, right_rows])
        self.roots = union_components(
            self.roots, members, np.full_like(members, members.min())
        )

    def _compare(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Link similar pairs using three increasingly expensive filters, each run only on the remaining candidates."""
        left, right = self._with_partners(self._sketches, left_rows, right_rows)
        self.compared += len(left_rows) * len(right_rows)
        self.computed += len(left) * len(right)
        if len(left):
            left, right = self._with_partners(self._rough_units, left, right)
        if not len(left):
            return
        cosines = self._units[left] @ self._units[right].T
        is_linked = cosines >= self._threshold - _ROUNDING_TOLERANCE
        if left_rows is right_rows:
            is_linked &= left[:, None] < right
        if (
            near_threshold := is_linked
            & (cosines < self._threshold + _ROUNDING_TOLERANCE)
        ).any():
            for i, j in np.argwhere(near_threshold):
                is_linked[i, j] = (
                    self._exact_cosine(left[i], right[j]) >= self._threshold
                )
        self.links[left] += is_linked @ self._copies[right]
        self.links[right] += is_linked.T @ self._copies[left]
        # Merging along one cross-component link per vector at least halves the number of components left to merge.
        while (
            unmerged := is_linked & (self.roots[left][:, None] != self.roots[right])
        ).any():
            for sources, targets, adjacency in (
                (left, right, unmerged),
                (right, left, unmerged.T),
            ):
                has_link = adjacency.any(axis=1)
                self.roots = union_components(
                    self.roots,
                    sources[has_link],
                    targets[adjacency.argmax(axis=1)[has_link]],
                )

    def _with_partners(
        self, approx_vectors: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each side's rows whose approximate dot product with another row on the other side may meet the threshold."""
        # The float32 error in a dot product is less than one epsilon per dimension, regardless of summation order.
        cutoff = self._threshold - (approx_vectors.shape[1] + 3) * _FLOAT32_EPSILON
        products = approx_vectors[left_rows] @ approx_vectors[right_rows].T
        if left_rows is right_rows:
            np.fill_diagonal(products, -np.inf)
        if products.max() < cutoff:
            return left_rows[:0], right_rows[:0]
        is_candidate = products >= cutoff
        return left_rows[is_candidate.any(axis=1)], right_rows[is_candidate.any(axis=0)]

    def _exact_cosine(self, left_row: int, right_row: int) -> float:
        """Compute the cosine with exact summation, so a pair at the threshold gets the same result in any block."""
        a = self._values[left_row]
        b = self._values[right_row]
        return math.fsum(a * b) / math.sqrt(math.fsum(a * a) * math.fsum(b * b))
