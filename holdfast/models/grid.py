"""Feature binning and candidate splits for tree models."""

from collections.abc import Mapping, Sequence

import numpy as np

from holdfast.models.model import Trees
from holdfast.models.preparation import Preparation, Records, Slot


def _compute_bin_edges(
    slot: Slot, quantiles: Sequence[float], max_bins: int
) -> np.ndarray:
    """Compute bin edges as midpoints between adjacent distinct values, in the slot's scaled units.

    If there are more than ``max_bins`` values, edges are chosen at quantiles. These are denser in the tails,
    where few rows span a wide range of values.
    """
    values = np.unique([*quantiles, slot.fill])
    lower_indices = np.arange(len(values) - 1)
    if len(values) > max_bins:
        probabilities = (1 - np.cos(np.pi * np.arange(1, max_bins) / max_bins)) / 2
        selected_quantiles = np.take(
            quantiles, (probabilities * len(quantiles)).astype(int)
        )
        lower_indices = np.minimum(
            np.searchsorted(values, selected_quantiles), len(values) - 2
        )
    midpoints = values[lower_indices] / 2 + values[lower_indices + 1] / 2
    return np.unique(((midpoints - slot.center) / slot.spread).astype(np.float32))


class BinGrid:
    """Encodes each feature as a column of small bin indices: intervals if numeric, categories if categorical.

    A *cell* is one bin of one column and identifies a split: rows in higher bins, or in exactly that category, go
    right. The sentinel cell ``no_split`` sends every row left.
    """

    def __init__(
        self,
        preparation: Preparation,
        quantiles: Mapping[str, Sequence[float]],
        max_bins: int,
    ):
        numeric = [
            (slot, _compute_bin_edges(slot, quantiles[name], max_bins))
            for name, slot in preparation.numbers.items()
        ]
        categorical = list(preparation.categories.values())
        self.widths = np.array(
            [len(edges) + 1 for _, edges in numeric]
            + [len(slots) for slots in categorical]
        )
        self.starts = np.cumsum(self.widths) - self.widths
        self.is_text = np.arange(len(self.widths)) >= len(numeric)
        self.no_split = int(self.widths.sum())
        self.bin_type = np.min_scalar_type(self.widths.max() - 1)

        cells = [
            (column, bin_no + 1, len(edges), slot.slot_no, threshold)
            for column, (slot, edges) in enumerate(numeric)
            for bin_no, threshold in enumerate([*edges, np.inf])
        ]
        cells += [
            (column, bin_no, bin_no, slot.slot_no, 0.5)
            for column, slots in enumerate(categorical, start=len(numeric))
            for bin_no, slot in enumerate(slots)
        ]
        *int_fields, thresholds = zip(*cells, (0, 1, 0, 0, np.inf))
        self.column, self.first_right, self.last_right, self.slot = (
            np.array(field, np.int32) for field in int_fields
        )
        self.cut = np.array(thresholds, np.float32)

    def bins(self, preparation: Preparation, records: Records) -> np.ndarray:
        """Return the bin indices of training records as an array of shape (features, records)."""
        columns = [
            np.searchsorted(
                self.cut[start : start + width],
                preparation.number_values(records, feature),
            )
            for feature, start, width in zip(
                preparation.numbers, self.starts, self.widths
            )
        ]
        columns += [
            preparation.category_places(records, feature)
            for feature in preparation.categories
        ]
        return np.array(columns, self.bin_type)

    def goes_right(
        self, bins: np.ndarray, rows: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return whether each of ``rows`` goes right at its corresponding split in ``cells``."""
        values = bins.ravel().take(
            self.column.take(cells) * np.intp(bins.shape[1]) + rows
        )
        return (values >= self.first_right.take(cells)) & (
            values <= self.last_right.take(cells)
        )

    def sends_right(
        self, bins: np.ndarray, cell: int, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Evaluate ``goes_right`` for a single split, which must not be ``no_split``."""
        column = self.column.item(cell)
        first_right = self.first_right.item(cell)
        return (
            bins[column][rows] == first_right
            if self.is_text[column]
            else bins[column][rows] >= first_right
        )

    def trees(
        self,
        num_trees: int,
        cells: np.ndarray,
        left: np.ndarray,
        value: np.ndarray,
        cover: np.ndarray,
        **ensemble_kwargs
    ) -> Trees:
        """Build an ensemble from nodes grown on this grid, converting cells to feature slots and thresholds."""
        cover = cover.astype(np.min_scalar_type(int(cover.max())))
        return Trees(
            num_trees,
            self.slot[cells],
            self.cut[cells],
            left.astype(np.int32),
            value,
            cover,
            **ensemble_kwargs
        )
