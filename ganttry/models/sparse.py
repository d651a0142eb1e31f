"""Feature rows as tasks see them. Work and memory grow with the cells that are not zero."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

NO_SLOT = -1


@dataclass(frozen=True)
class SparseRows:
    """A matrix whose first `slots` columns are one-hot blocks, and whose others hold `values`.

    Row `i` has a one in each of the columns `indices[i]`, one for every category. A category whose
    value is unknown has the index `NO_SLOT`.
    """

    indices: np.ndarray
    values: np.ndarray
    slots: int = 0

    @classmethod
    def of(
        cls, features: np.ndarray | SparseRows, slot_counts: Sequence[int] = ()
    ) -> SparseRows:
        """From rows that start with the slot numbers of categories that have these counts."""
        if isinstance(features, SparseRows):
            return features
        numbers = features[:, : len(slot_counts)].astype(np.int64)
        firsts = np.cumsum([0, *slot_counts])
        indices = np.where(numbers == NO_SLOT, NO_SLOT, numbers + firsts[:-1])
        return cls(indices, features[:, len(slot_counts) :], int(firsts[-1]))

    def __len__(self) -> int:
        return len(self.values)

    def __getitem__(self, rows: np.ndarray | slice) -> SparseRows:
        return SparseRows(self.indices[rows], self.values[rows], self.slots)

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        total = self.values @ weights[self.slots :]
        for slots in self.indices.T:
            known = slots != NO_SLOT
            total[known] += weights[slots[known]]
        return total

    @property
    def width(self) -> int:
        return self.slots + self.values.shape[1]

    def with_values(self, values: np.ndarray) -> SparseRows:
        return replace(self, values=values)

    def add_transposed(self, total: np.ndarray, factors: np.ndarray) -> None:
        """Add the transposed matrix times `factors` to `total`, which has a row for each column."""
        total[self.slots :] += self.values.T @ factors
        for slots in self.indices.T:
            known = slots != NO_SLOT
            np.add.at(total, slots[known], factors[known])

    def cross_products(self) -> np.ndarray:
        """The transposed matrix times the matrix. Use it only on few slots."""
        total = np.zeros((self.width, self.width))
        self.add_transposed(total[:, self.slots :], self.values)
        total[self.slots :, : self.slots] = total[: self.slots, self.slots :].T
        for left, right in product(self.indices.T, repeat=2):
            both = (left != NO_SLOT) & (right != NO_SLOT)
            np.add.at(total, (left[both], right[both]), 1)
        return total

    def used_slots(self) -> tuple[np.ndarray, np.ndarray]:
        """The slots that any row sets, and their 0/1 columns. Use it only on few rows."""
        rows, categories = np.nonzero(self.indices != NO_SLOT)
        used, places = np.unique(self.indices[rows, categories], return_inverse=True)
        columns = np.zeros((len(self), len(used)), self.values.dtype)
        columns[rows, places] = 1
        return used, columns

    def squared_lengths(self) -> np.ndarray:
        return (self.values**2).sum(axis=1) + (self.indices != NO_SLOT).sum(axis=1)

    def inner_products(self, other: SparseRows) -> np.ndarray:
        """The dot product of every row with every row of `other`."""
        products = self.values @ other.values.T
        for own, others in zip(self.indices.T, other.indices.T):
            products += (own[:, None] == others) & (others != NO_SLOT)
        return products
