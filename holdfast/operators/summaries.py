"""Moments, quantiles and exact medians of numeric columns, without sorting or shuffling the rows.

Spark's ``median`` collects every distinct value of a column in one task. Here each task builds a bounded-size
quantile sketch that tracks its rank error, which bounds the median to a narrow interval. Clamping the column to
that interval preserves the median and reduces cardinality, so the scan is repeated on clamped values until the
sketch is exact: one pass for low-cardinality columns, two for up to millions of rows, and four for 10^11 rows.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.sql import quoted
from holdfast.operators.partials import tree_aggregate
from holdfast.runtime import TooLargeError

SKETCH_SIZE = 4_096
QUANTILE_STEPS = 1_000
MAX_SUMMARIES = 2_000


@dataclass(frozen=True)
class NumericSummary:
    """Statistics of a numeric column's finite values. Only the evenly spaced quantiles are approximate."""

    rows: int = 0
    present: int = 0
    low: float | None = None
    high: float | None = None
    mean: float = 0.0
    variance: float = 0.0
    median: float = 0.0
    quantiles: Sequence[float] = ()


@dataclass(frozen=True)
class Sketch:
    """Mergeable quantile sketch holding sorted ``values``, their ``counts`` and the moments of the input.

    Compaction rounds values up to the next retained value, so ranks are underestimated by at most ``slack``.
    """

    rows: int
    mean: float
    squares: float
    values: np.ndarray
    counts: np.ndarray
    slack: int = 0

    @classmethod
    def of(
        cls, values: np.ndarray, lower: float = -math.inf, upper: float = math.inf
    ) -> "Sketch":
        """Build an exact sketch of the finite ``values``, clamped to ``[lower, upper]``."""
        clamped = np.clip(values[np.isfinite(values)], lower, upper)
        mean = clamped.sum() / max(len(clamped), 1)
        return cls(
            len(values),
            mean,
            np.square(clamped - mean).sum(),
            *np.unique(clamped, return_counts=True),
        )

    @classmethod
    def merged(cls, parts: Sequence["Sketch"], size: int) -> "Sketch":
        """Merge sketches into one with at most about ``size`` values. The min and max keep their exact counts."""
        weights, means = np.array([(part.counts.sum(), part.mean) for part in parts]).T
        mean = weights @ means / max(weights.sum(), 1)
        sum_squares = sum(part.squares for part in parts) + weights @ np.square(
            means - mean
        )
        values, inverse_indices = np.unique(
            np.concatenate([part.values for part in parts]), return_inverse=True
        )
        counts = np.bincount(
            inverse_indices, np.concatenate([part.counts for part in parts])
        ).astype(np.int64)
        rank_error = sum(part.slack for part in parts)
        if len(values) > size:
            ranks = np.cumsum(counts)
            quantile_indices = np.searchsorted(
                ranks, np.linspace(ranks[0], ranks[-2], size)
            )
            keep_indices = np.append(np.unique(quantile_indices), len(values) - 1)
            bin_counts = np.diff(ranks[keep_indices], prepend=0)
            values, counts, rank_error = (
                values[keep_indices],
                bin_counts,
                rank_error + int((bin_counts - counts[keep_indices]).max()),
            )
        return cls(
            sum(part.rows for part in parts),
            mean,
            sum_squares,
            values,
            counts,
            rank_error,
        )

    def at(self, ranks) -> list[float]:
        """Return the values at the given 1-based ranks."""
        return self.values[np.searchsorted(np.cumsum(self.counts), ranks)].tolist()

    def middle(self) -> list[float]:
        """Return lower and upper bounds on the median. When ``slack`` is 0, these are the exact middle values."""
        count = int(self.counts.sum())
        return self.at([(count + 1) // 2 - self.slack, count // 2 + 1])

    def summary(self, median: float) -> NumericSummary:
        """Return summary statistics. The sketch must have been built from unclamped values."""
        count = int(self.counts.sum())
        if not count:
            return NumericSummary(self.rows)
        quantiles = self.at(np.linspace(0, count, QUANTILE_STEPS + 1))
        moments = float(self.mean), float(self.squares / count)
        return NumericSummary(
            self.rows, count, quantiles[0], quantiles[-1], *moments, median, quantiles
        )


def _sketch_batch(
    per: str | None, intervals: Mapping[tuple, Sequence[float]], batch: pa.RecordBatch
) -> dict:
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.column_names
    }
    groups = columns.pop(per, None)
    group_masks = (
        {(): slice(None)}
        if per is None
        else {(group,): groups == group for group in np.unique(groups).tolist()}
    )
    return {
        (*group, name): Sketch.of(
            values[mask].astype(float), *intervals.get((*group, name), ())
        )
        for group, mask in group_masks.items()
        for name, values in columns.items()
    }


def _merge_sketches_by_key(
    size: int, parts: Sequence[Mapping[tuple, Sketch]]
) -> dict[tuple, Sketch]:
    sketches_by_key = defaultdict(list)
    for part in parts:
        for key, sketch in part.items():
            sketches_by_key[key].append(sketch)
    if len(sketches_by_key) > MAX_SUMMARIES:
        raise TooLargeError(
            f"Expected at most {MAX_SUMMARIES:,} column summaries, but found more."
        )
    return {
        key: Sketch.merged(sketches, size) for key, sketches in sketches_by_key.items()
    }


def summarize_numeric_columns(
    df: DataFrame,
    columns: Sequence[str],
    per: str | None = None,
    sketch_size: int = SKETCH_SIZE,
) -> dict[tuple, NumericSummary]:
    """Return summaries keyed by ``(name,)``, or by ``(group, name)`` when grouped by the non-null column ``per``."""

    def compute_sketches(
        names: Sequence[str], intervals: Mapping
    ) -> dict[tuple, Sketch]:
        numeric_df = df.selectExpr(
            *filter(None, [per]), *[f"double({c}) as {c}" for c in map(quoted, names)]
        )
        return tree_aggregate(
            numeric_df,
            partial(_sketch_batch, per, intervals),
            partial(_merge_sketches_by_key, sketch_size),
        )

    unclamped = compute_sketches(columns, {}) if columns else {}
    medians, pending = {}, {
        key: sketch for key, sketch in unclamped.items() if len(sketch.values)
    }
    while pending:
        median_bounds = {key: sketch.middle() for key, sketch in pending.items()}
        medians |= {
            key: lower if lower == upper else (lower + upper) / 2
            for key, (lower, upper) in median_bounds.items()
        }
        intervals = {
            key: bounds
            for key, bounds in median_bounds.items()
            if pending[key].slack and bounds[0] < bounds[1]
        }
        clamped = (
            compute_sketches(sorted({key[-1] for key in intervals}), intervals)
            if intervals
            else {}
        )
        pending = {key: clamped[key] for key in intervals}
    defaults = {} if per else {(name,): NumericSummary() for name in columns}
    return defaults | {
        key: sketch.summary(medians.get(key, 0.0)) for key, sketch in unclamped.items()
    }
