"""P-values for the drift tests, evaluated on one aggregated row per feature and batch."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, least, lit, when

MIN_P_VALUE = 1e-12
# Above this squared, scaled Kolmogorov-Smirnov statistic, the tail probability is below double precision.
_TAIL_CUTOFF = 20
# An exponent for which exp() stays well within the range of a double.
_MAX_SAFE_EXPONENT = 500
# When the smaller sample exceeds this size, the multi-step walk is faster than the row-by-row method. Both are exact.
_MAX_LATTICE_LINES = 2_000
# Probabilities below _VANISHING only slow down the CPU. Relative differences below _ROUNDING are rounding error.
_VANISHING, _ROUNDING = 1e-100, 1e-10


def clamp_p_value(p_value: Column) -> Column:
    """Cap a p-value at 1 and set values below ``MIN_P_VALUE``, which are numerical noise, to 0."""
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(least(p_value, lit(1.0)))


def kolmogorov_sf(x: str) -> Column:
    """Return the survival function of the Kolmogorov distribution. Below 0.15 it equals 1 to double precision."""
    term = f"if(k % 2 = 1, 2D, -2D) * exp(-2D * k * k * pow({x}, 2))"
    return expr(
        f"if({x} < 0.15D, 1D, aggregate(sequence(1, 60), 0D, (total, k) -> total + {term}))"
    )


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square upper tail probability, using the finite series for integer ``dof``."""
    if dof == 0 or statistic <= 0:
        return 1.0
    half = statistic / 2
    offset = (dof % 2) / 2
    # The terms are Poisson weights, so terms many standard deviations from the mean are negligible.
    radius = 10 * math.sqrt(half) + 50
    powers = (
        j + offset
        for j in range(max(0, int(half - radius)), min(dof // 2, int(half + radius)))
    )
    series_sum = math.fsum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return series_sum + (math.erfc(math.sqrt(half)) if offset else 0.0)


def _exact_tail_probability(gap: int, n: int, m: int) -> float:
    """Compute the KS tail probability one lattice row at a time.

    For each point in the band, track the probability that the walk reaches it after having left the band.
    """
    p, q = n / (n + m), m / (n + m)
    log_factorials = np.fromiter(map(math.lgamma, range(1, n + m + 2)), float)

    def visit_probability(row: int, col: int | np.ndarray) -> float | np.ndarray:
        log_binom = (
            log_factorials[row + col] - log_factorials[row] - log_factorials[col]
        )
        return np.exp(log_binom + row * math.log(p) + col * math.log(q))

    decay = q ** np.arange(1, min(int(_MAX_SAFE_EXPONENT / -math.log(q)), m) + 2)
    exit_probs = np.zeros(m + 1)
    end = min((gap - 1) // n, m) + 1
    for row in range(1, n + 1):
        start = max((row * m - gap) // n + 1, 0)
        prev_end = end
        end = min((row * m + gap - 1) // n, m) + 1
        if start >= prev_end:
            return 1.0
        exit_probs[prev_end:end] = visit_probability(row - 1, np.arange(prev_end, end))
        carry = visit_probability(row, start - 1) if start else 0.0
        for chunk_start in range(start, end, len(decay)):
            chunk = exit_probs[chunk_start:end][: len(decay)]
            chunk[:] = (carry + p * np.cumsum(chunk / decay[: len(chunk)])) * decay[
                : len(chunk)
            ]
            carry = chunk[-1]
    return float(exit_probs[m] / visit_probability(n, m))


def _binomial_log_pmf(trials: int, p: float, start: int, count: int) -> np.ndarray:
    """Return the binomial log-PMF at ``count`` consecutive values from ``start``, which must all be in the support."""
    log_binom = (
        math.lgamma(trials + 1)
        - math.lgamma(start + 1)
        - math.lgamma(trials - start + 1)
    )
    successes = np.arange(start + 1, start + count)
    log_ratios = np.log((trials + 1 - successes) / successes * (p / (1 - p)))
    return (
        log_binom
        + start * math.log(p)
        + (trials - start) * math.log1p(-p)
        + np.append(0, np.cumsum(log_ratios))
    )


class _MultiStepWalk:
    """A lattice random walk that advances in blocks of thousands of steps.

    The position is the number of steps taken along the ``n`` axis, relative to the band's lower edge. More than
    ``_reach`` from the edges, a block transition is a convolution. Edge effects are computed on a reduced band with
    the middle removed. The edges move in a nearly periodic pattern, so a few cached matrices cover all blocks.
    """

    def __init__(self, gap: int, n: int, m: int):
        self._gap = gap
        self._n = n
        self._steps = n + m
        self._across = n / (n + m)
        variance = math.sqrt(n) / 4
        self._longest = int(variance / (self._across * (1 - self._across)))
        # By Bernstein's inequality, the probability of a larger deviation within one block is below exp(-50).
        self._reach = math.ceil(19 + math.sqrt(278 + 100 * variance))
        self._width = (2 * gap - 2) // self._steps + 1
        self._kept = min(self._width, 2 * self._reach)
        self._known_moves, self._known_exits = {}, {}

    def _edges(self, step: int | np.ndarray) -> tuple:
        """Return the band's inclusive lower and exclusive upper bound at ``step``."""
        center = step * self._n
        return (center - self._gap) // self._steps + 1, (
            center + self._gap - 1
        ) // self._steps + 1

    def _pattern(self, start: int, end: int) -> tuple[int, int, int]:
        """Return a cache key for both edge paths. Equal-length paths never cross, so their sums identify them."""
        low, high = self._edges(np.arange(start, end + 1))
        return end - start, int((low - low[0]).sum()), int((high - low[0]).sum())

    def _break_between(self, first: int, last: int) -> int:
        """Return the step closest to the start of a period. Splitting there makes cached patterns recur."""
        return first + int(
            np.argmin(np.arange(first, last + 1) * self._n % self._steps)
        )

    def _moves(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the unconstrained displacement kernel and the transition matrix within the reduced band."""
        if (cache_key := self._pattern(start, end)) not in self._known_moves:
            if end - start == 1:
                (prev_low, _), (low, high) = self._edges(start), self._edges(end)
                kernel = np.zeros(2 * self._reach + 1)
                kernel[self._reach - (low - prev_low) :][:2] = (
                    1 - self._across,
                    self._across,
                )
                transition = self._spread(kernel)[self._reach : -self._reach].copy()
                transition[high - low - (self._width - self._kept) :] = 0
            else:
                margin = max((end - start) // 4, 1)
                split = self._break_between(start + margin, end - margin)
                left = self._moves(start, split)
                right = self._moves(split, end)
                kernel = np.convolve(left[0], right[0], "same")
                transition = right[1] @ left[1]
            self._known_moves[cache_key] = kernel * (
                kernel > _VANISHING
            ), transition * (transition > _VANISHING)
        return self._known_moves[cache_key]

    def _spread(self, kernel: np.ndarray) -> np.ndarray:
        """Return the convolution matrix from the reduced band to that band padded by ``_reach`` on each side."""
        return np.lib.stride_tricks.sliding_window_view(
            np.pad(kernel, self._kept - 1), self._kept
        )[:, ::-1]

    def _exits(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the displacement kernel and the part of its convolution matrix due to paths that leave the band."""
        if (cache_key := self._pattern(start, end)) not in self._known_exits:
            kernel, transition = self._moves(start, end)
            exits = self._spread(kernel) - np.pad(
                transition, [(self._reach, self._reach), (0, 0)]
            )
            self._known_exits[cache_key] = kernel, exits * (
                exits > _ROUNDING * self._spread(kernel)
            )
        return self._known_exits[cache_key]

    def tail(self) -> float:
        """Sum, over all blocks, the probability of first leaving the band in that block, given the endpoint (n, m)."""
        n = self._n
        steps = self._steps
        radius = self._reach
        half = self._kept // 2
        n_removed = self._width - self._kept
        log_end_prob = _binomial_log_pmf(steps, self._across, n, 1)
        in_band = np.zeros(self._width)
        start = 0
        tail_prob = 0.0
        in_band[-self._edges(0)[0]] = 1
        while start < steps and in_band.any():
            end = min(
                self._break_between(start + self._longest // 2, start + self._longest),
                steps,
            )
            (kernel, exits), exited = self._exits(start, end), np.zeros(
                self._width + 2 * radius
            )
            exited[: len(exits)] += exits[:, :half] @ in_band[:half]
            exited[n_removed:] += exits[:, half:] @ in_band[n_removed + half :]
            low, high = self._edges(end)
            in_band = (np.convolve(in_band, kernel) - exited)[radius:-radius]
            in_band[high - low :] = in_band[in_band < _VANISHING] = 0

            # In descending order, each position needs one more of the remaining steps to be along the n axis.
            min_needed = n - (low - radius + len(exited) - 1)
            first = max(min_needed, 0)
            last = min(min_needed + len(exited), steps - end + 1)
            if first < last:
                weights = np.exp(
                    _binomial_log_pmf(steps - end, self._across, first, last - first)
                    - log_end_prob
                )
                tail_prob += (
                    exited[::-1][first - min_needed : last - min_needed] @ weights
                )
            start = end
        return float(tail_prob)


def exact_ks_tail(statistic: float, n: int, m: int) -> float:
    """Return the exact two-sample Kolmogorov-Smirnov p-value for sample sizes ``n`` and ``m``.

    Assumes both samples come from the same continuous distribution. Each interleaving of the samples is a lattice
    path, and all paths are equally likely for a random walk conditioned to end at (n, m). The p-value is the
    probability that the walk leaves the band where the ECDF difference is below ``statistic``. Unlike path counts,
    these probabilities fit in a double at any sample size.
    """
    n, m = sorted((n, m))
    gap = round(statistic * n * m)
    if statistic**2 * n * m / (n + m) > _TAIL_CUTOFF:
        return 0.0
    if not gap:
        return 1.0
    return (
        _exact_tail_probability(gap, n, m)
        if n <= _MAX_LATTICE_LINES
        else _MultiStepWalk(gap, n, m).tail()
    )
