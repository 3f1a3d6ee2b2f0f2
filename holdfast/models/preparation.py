"""Feature preprocessing that applies a fitted slot table to Arrow batches inside tasks.

This is the dense counterpart of ``operators.features.design_matrix``. It is stored with the model, so derived
features are recomputed when a record is perturbed, as in a feature permutation or a Shapley coalition.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.functions.business import (
    ENGAGEMENT_WEIGHTS,
    INACTIVITY_FEATURE,
    account_ratio_exprs,
    engagement_score,
)
from holdfast.functions.sql import finite, literal, quoted

Records = Mapping[str, pa.Array]

# A preparation is serialised with its model, so its slots must fit in the memory of a single process.
MAX_SLOTS = 2_000_000
_MAX_MATRIX_CELLS = 1 << 23
DERIVED_FEATURE_SOURCES = {
    "support_ticket_rate": ("support_tickets", "tenure_months"),
    "revenue_per_month": ("total_revenue", "tenure_months"),
    "payment_risk_index": ("payment_failures", "monthly_fee"),
    "engagement_score": tuple(ENGAGEMENT_WEIGHTS),
}


class Slot(NamedTuple):
    """One encoded model input, corresponding to a row of the slot table."""

    slot: str
    slot_no: int
    feature: str
    feature_group: str
    kind: str
    category: str
    fill: float
    center: float
    spread: float
    low: float | None
    high: float | None


def _to_numeric(column: pa.Array) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False).astype(float)
    values[np.isinf(values)] = np.nan
    return values


def _fill_nulls(values: pa.Array, fill_value: int) -> np.ndarray:
    return (values.fill_null(fill_value) if values.null_count else values).to_numpy()


class Preparation:
    """Encodes raw records as a matrix with one row per slot and one column per record."""

    def __init__(
        self, slots: Iterable[Slot], usage_weights: Mapping[str, float] | None = None
    ):
        self.usage_weights = {
            name: float((usage_weights or ENGAGEMENT_WEIGHTS)[name])
            for name in ENGAGEMENT_WEIGHTS
        }
        self.slots = tuple(sorted(slots, key=lambda slot: slot.slot_no))
        self.numbers = {
            slot.feature: slot for slot in self.slots if slot.kind == "number"
        }
        self.categories: dict[str, list[Slot]] = {}
        for slot in self.slots:
            if slot.kind == "category":
                self.categories.setdefault(slot.feature, []).append(slot)
        self._scales = {
            feature: [
                np.array(values)
                for values in zip(
                    *((slot.slot_no, slot.center, slot.spread) for slot in slots)
                )
            ]
            for feature, slots in self.categories.items()
        }
        self.inputs = tuple(
            dict.fromkeys(name for slot in self.slots for name in self.sources(slot))
        )

    @classmethod
    def from_rows(
        cls, rows: Iterable[Mapping], usage_weights: Mapping[str, float] | None = None
    ) -> "Preparation":
        """Build a preparation from the collected rows of a slot table."""
        return cls(
            (Slot(*(row[name] for name in Slot._fields)) for row in rows), usage_weights
        )

    @staticmethod
    def sources(slot: Slot) -> tuple[str, ...]:
        """Return the raw features that a slot's value depends on."""
        return DERIVED_FEATURE_SOURCES.get(slot.feature, (slot.feature,))

    def raw_value(self, name: str) -> str:
        """Return the SQL expression for a slot's value after imputation but before scaling."""
        slot = next((slot for slot in self.slots if slot.slot == name), None)
        if slot is None:
            raise ValueError(f"The model has no slot {name!r}.")
        if slot.kind == "category":
            expr = f"double({quoted(slot.feature)} = {literal(slot.category)})"
        elif slot.feature == "engagement_score":
            bounds = {
                name: (self.numbers[name].low, self.numbers[name].high)
                for name in self.usage_weights
            }
            expr = engagement_score(bounds, self.usage_weights)
        else:
            expr = account_ratio_exprs().get(slot.feature, finite(slot.feature))
        return f"coalesce({expr}, {literal(slot.fill)})"

    def _usage_level(self, records: Records, feature: str) -> np.ndarray:
        slot = self.numbers[feature]
        values = _to_numeric(records[feature])
        if slot.low == slot.high:
            scaled = np.full_like(values, np.nan if slot.low is None else 0.0)
        else:
            scaled = (values - slot.low) / (slot.high - slot.low)
        return 1 - scaled if feature == INACTIVITY_FEATURE else scaled

    def _raw_numbers(self, records: Records, feature: str) -> np.ndarray:
        if feature not in DERIVED_FEATURE_SOURCES:
            return _to_numeric(records[feature])
        if feature == "engagement_score":
            return sum(
                weight * self._usage_level(records, name)
                for name, weight in self.usage_weights.items()
            )
        left, right = (
            _to_numeric(records[name]) for name in DERIVED_FEATURE_SOURCES[feature]
        )
        return (
            left * right
            if feature == "payment_risk_index"
            else left / np.where(right == 0, 1.0, right)
        )

    def number_values(self, records: Records, feature: str) -> np.ndarray:
        """Return the imputed and scaled values of a numeric feature."""
        slot = self.numbers[feature]
        raw = self._raw_numbers(records, feature)
        return (np.where(np.isfinite(raw), raw, slot.fill) - slot.center) / slot.spread

    def category_places(self, records: Records, feature: str) -> np.ndarray:
        """Return each record's index into a categorical feature's slots. Unseen categories map to one past the end."""
        slots = self.categories[feature]
        column = records[feature]
        encoded = (
            column
            if pa.types.is_dictionary(column.type)
            else column.dictionary_encode()
        )
        vocabulary = pa.array(
            [slot.category for slot in slots], encoded.dictionary.type
        )
        indices = _fill_nulls(pc.index_in(encoded.dictionary, vocabulary), len(slots))
        null_index = next((i for i, slot in enumerate(slots) if slot.fill), len(slots))
        return np.append(indices, null_index).take(
            _fill_nulls(encoded.indices, len(indices))
        )

    def rewrite(
        self, matrix: np.ndarray, records: Records, features: Collection[str]
    ) -> None:
        """Update ``matrix`` in place, encoding the slots that depend on any of the raw ``features``."""
        for feature, slot in self.numbers.items():
            if any(source in features for source in self.sources(slot)):
                matrix[slot.slot_no] = self.number_values(records, feature)
        for feature in self.categories.keys() & features:
            indices, (slot_no, center, spread) = (
                self.category_places(records, feature),
                self._scales[feature],
            )
            known = np.flatnonzero(indices < len(slot_no))
            matrix[slot_no] = ((0 - center) / spread)[:, None]
            matrix[slot_no[indices[known]], known] = ((1 - center) / spread)[
                indices[known]
            ]

    def encode(self, records: Records, dtype: type = np.float64) -> np.ndarray:
        """Encode a batch of records as a matrix of slot values."""
        matrix = np.empty((len(self.slots), len(records[self.inputs[0]])), dtype)
        self.rewrite(matrix, records, self.inputs)
        return matrix

    @property
    def records_at_once(self) -> int:
        """The number of records per chunk that keeps the encoded matrix size bounded, whatever the slot count."""
        return max(_MAX_MATRIX_CELLS // len(self.slots), 1)

    def in_pieces(
        self,
        func: Callable[[np.ndarray], np.ndarray],
        records: Records,
        dtype: type = np.float64,
    ) -> np.ndarray:
        """Compute ``func(encode(records))`` in chunks to bound memory. ``func`` must return one column per record."""
        starts = range(0, len(records[self.inputs[0]]) or 1, self.records_at_once)
        chunks = (
            {name: records[name].slice(start, starts.step) for name in self.inputs}
            for start in starts
        )
        return np.hstack([func(self.encode(chunk, dtype)) for chunk in chunks])
