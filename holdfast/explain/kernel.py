"""Kernel SHAP: model-agnostic Shapley value estimates by weighted regression on coalitions (Lundberg and Lee, 2017).

The players are the raw features. A coalition's value is the mean model output over the background rows, with the
coalition's features replaced by the record's values. Coalitions are sampled in complementary pairs (Covert and Lee,
2021), which makes the estimate exact for all pairwise interactions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from holdfast.explain.attributions import Attributions, with_explanation
from holdfast.models.model import (
    DenseLayers,
    Model,
    Predictor,
    apply_link,
    columns_to_list_array,
    fits_a_task,
)
from holdfast.models.scoring import share
from holdfast.runtime import TooLargeError, create_small_df
from holdfast.schema import SEED

# With 30 features, this gives an error of about 10% of the total magnitude of the Shapley values.
DEFAULT_NUM_COALITIONS = 256
MAX_BACKGROUND_ROWS = 10_000
_MAX_EVALUATIONS_PER_CALL = 4_096
# Small enough for a neural network's activations to stay in the CPU cache.
_MAX_NETWORK_EVALUATIONS = 1_024


def sample_coalitions(
    n_players: int, budget: int, seed: int = SEED
) -> tuple[np.ndarray, np.ndarray]:
    """Sample about ``budget`` coalitions and return their boolean masks (one per row) and regression weights.

    The budget is split across coalition sizes, and a size is fully enumerated if its allocation allows.
    Single-player coalitions are always fully enumerated.
    """
    rng = np.random.default_rng(seed)
    mass = {
        k: (1 if 2 * k == n_players else 2) / (k * (n_players - k))
        for k in range(1, n_players // 2 + 1)
    }
    masks = []
    weights = []
    remaining_pairs = budget // 2
    for size in list(mass):
        n_samples = max(round(remaining_pairs * mass[size] / sum(mass.values())), 1)
        if (
            size == 1
            or math.comb(n_players, size) <= n_samples
            or 2**n_players - 2 <= budget
        ):
            selected = list(combinations(range(n_players), size))
        else:
            selected = [
                rng.choice(n_players, size, replace=False) for _ in range(n_samples)
            ]
        masks += [np.isin(np.arange(n_players), coalition) for coalition in selected]
        weights += [mass.pop(size) / len(selected)] * len(selected)
        remaining_pairs -= len(selected)
    mask_matrix = np.array(masks, bool).reshape(-1, n_players)
    return np.vstack([mask_matrix, ~mask_matrix]), np.tile(weights, 2)


@dataclass
class _Explainer:
    """Executor-side Kernel SHAP explainer for one model ``output``. Background columns are in player order."""

    model: Predictor
    background: pa.RecordBatch
    coalitions: np.ndarray
    weights: np.ndarray
    output: int

    def predict(self, batch) -> np.ndarray:
        return self.model.predict(batch)[self.output]

    @staticmethod
    def _mixed(
        data: dict[str, pa.Array], coalitions: np.ndarray, rows: np.ndarray, bg_row: int
    ) -> dict[str, pa.Array]:
        """Build one sample per row and coalition, taking features outside the coalition from ``bg_row``."""
        source_rows = np.where(coalitions.T[:, None, :], rows[:, None], bg_row).reshape(
            len(data), -1
        )
        return {
            name: values.take(indices)
            for (name, values), indices in zip(data.items(), source_rows)
        }

    def _worths(
        self, data: dict[str, pa.Array], rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield coalition values for ``rows`` in chunks. ``data`` must start with the background rows."""
        bg_rows = range(len(self.background))
        for idx in np.array_split(
            rows,
            min(
                len(rows) * len(self.weights) // _MAX_EVALUATIONS_PER_CALL + 1,
                len(rows),
            ),
        ):
            masked_batches = (
                self._mixed(data, self.coalitions, idx, bg_row) for bg_row in bg_rows
            )
            total = sum(
                self.model.predict(batch)[self.output].astype(float)
                for batch in masked_batches
            )
            yield total.reshape(len(idx), -1) / len(bg_rows)

    @cached_property
    def _stand_ins(self) -> tuple[np.ndarray, np.ndarray]:
        """Return representative coalitions and an index mapping each (slot, coalition) pair to one of them.

        A representative has the same mask as the original coalition on the slot's source features.
        """
        preparation = self.model.preparation
        players = self.background.column_names
        representatives = {}
        for sources in set(map(preparation.sources, preparation.slots)):
            masks = self.coalitions[:, [players.index(name) for name in sources]]
            _, first_indices, group_ids = np.unique(
                masks, axis=0, return_index=True, return_inverse=True
            )
            representatives[sources] = first_indices[group_ids.ravel()]
        by_slot = np.array(
            [representatives[preparation.sources(slot)] for slot in preparation.slots]
        )
        unique_indices, inverse = np.unique(by_slot, return_inverse=True)
        return self.coalitions[unique_indices], inverse.reshape(by_slot.shape)

    def _network_worths(
        self, data: dict[str, pa.Array], rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield coalition values like ``_worths``, optimised for neural networks.

        Encoding the inputs costs more than the forward pass, so only representative coalitions are encoded.
        Single precision is faster, and its rounding error is far below the sampling error.
        """
        model, (masks, mask_indices), n_coalitions = (
            self.model,
            self._stand_ins,
            len(self.weights),
        )
        step = max(
            min(_MAX_NETWORK_EVALUATIONS, model.preparation.records_at_once)
            // n_coalitions,
            1,
        )
        chunk_size = max(
            min(4 * _MAX_EVALUATIONS_PER_CALL, model.preparation.records_at_once)
            // len(masks),
            1,
        )
        for chunk in np.split(rows, range(chunk_size, len(rows), chunk_size)):
            total = np.zeros((len(chunk), n_coalitions))
            offsets = (
                np.arange(len(mask_indices))[:, None] * len(chunk) + np.arange(step)
            )[..., None] * len(masks)
            offsets = offsets + mask_indices[:, None]
            for bg_row in range(len(self.background)):
                encoded = model.preparation.encode(
                    self._mixed(data, masks, chunk, bg_row), np.float32
                ).ravel()
                for start in range(0, len(chunk), step):
                    inputs = encoded[start * len(masks) :].take(
                        offsets[:, : len(chunk) - start]
                    )
                    margins = model.core.margin(inputs.reshape(len(mask_indices), -1))
                    total[start : start + step] += apply_link(model.link, margins)[
                        self.output
                    ].reshape(-1, n_coalitions)
            yield total / len(self.background)

    def explain(
        self, batch: dict[str, pa.Array], base_value: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Shapley values (one row per player) and the model outputs for a batch."""
        data = {}
        differs = []
        n_background = len(self.background)
        for name, values in batch.items():
            combined = pa.concat_arrays(
                [self.background[name].cast(values.type), values]
            )
            codes = pc.dictionary_encode(
                combined, null_encoding="encode"
            ).indices.to_numpy()
            differs.append(
                (codes[n_background:] != codes[0])
                | (codes[:n_background] != codes[0]).any()
            )
            data[name] = (
                combined
                if pa.types.is_floating(combined.type)
                else combined.dictionary_encode()
            )
        active = np.array(differs).T
        outputs = self.predict(batch)
        n_rows, n_players = active.shape
        is_network = isinstance(self.model, Model) and isinstance(
            self.model.core, DenseLayers
        )
        value_fn = (
            self._network_worths if is_network and n_players > 1 else self._worths
        )
        weighted = self.coalitions * self.weights[:, None]
        xtwy = np.vstack(
            [
                (y - base_value) @ weighted
                for y in value_fn(data, n_background + np.arange(n_rows))
            ]
        )

        # Solve weighted least squares, constrained so the values sum to the output minus the base value. A feature
        # that matches every background row has no effect, so its value is fixed at exactly 0.
        lhs = np.zeros((n_rows, n_players + 1, n_players + 1))
        both_active = active[:, None] & active[:, :, None]
        lhs[:, :-1, :-1] = np.where(
            both_active, self.coalitions.T @ weighted, np.eye(n_players)
        )
        lhs[:, :-1, -1] = lhs[:, -1, :-1] = active
        lhs[:, -1, -1] = ~active.any(axis=1)
        rhs = np.column_stack([xtwy * active, outputs - base_value])
        return np.linalg.solve(lhs, rhs[..., None])[:, :-1, 0].T, outputs


def kernel_attributions(
    df: DataFrame,
    model: Predictor,
    key: str,
    background: DataFrame | None,
    n_coalitions: int = DEFAULT_NUM_COALITIONS,
    output: int = 0,
) -> Attributions:
    """Estimate Shapley values for each record's prediction relative to the ``background`` rows.

    Coalitions are built and scored in the task that processes the record, so they are never shuffled.
    """
    if not fits_a_task(model):
        raise TooLargeError(
            "Kernel estimates need a model that fits a task; tree_attributions takes any forest."
        )
    players = sorted(model.inputs)
    dtypes = dict(df.dtypes)
    input_cols = [
        col(name).cast("string" if dtypes[name] == "string" else "double")
        for name in players
    ]
    bg_table = (
        None
        if background is None
        else background.select(*input_cols).limit(MAX_BACKGROUND_ROWS + 1).toArrow()
    )
    if not bg_table:
        raise ValueError("Kernel Shapley values need at least one background row.")
    if len(bg_table) > MAX_BACKGROUND_ROWS:
        raise TooLargeError(
            f"Expected at most {MAX_BACKGROUND_ROWS:,} background rows, but found more."
        )

    masks_and_weights = sample_coalitions(len(players), n_coalitions)
    explainer = _Explainer(
        model, pa.concat_batches(bg_table.to_batches()), *masks_and_weights, output
    )
    base_value = float(explainer.predict(explainer.background).mean())
    broadcast = share(df.sparkSession, explainer)

    @arrow_udf("shap array<double>, output double")
    def explain(*columns: pa.Array) -> pa.Array:
        shap_values, outputs = broadcast.value.explain(
            dict(zip(players, columns)), base_value
        )
        return pa.record_batch(
            {"shap": columns_to_list_array(shap_values), "output": outputs}
        ).to_struct_array()

    return Attributions(
        with_explanation(df, explain, input_cols), key, players, base_value
    )


def build_default_background(df: DataFrame, model: Model) -> DataFrame:
    """Build a single-row background for ``df`` from the model's imputation values."""
    preparation = model.preparation
    fill_values = {name: slot.fill for name, slot in preparation.numbers.items()}
    fill_values |= {
        slot.feature: slot.category
        for slot in preparation.slots
        if slot.kind == "category" and slot.fill
    }
    schema = ", ".join(
        f"{name} {'string' if name in preparation.categories else 'double'}"
        for name in model.inputs
    )
    return create_small_df(df.sparkSession, [fill_values], schema)
