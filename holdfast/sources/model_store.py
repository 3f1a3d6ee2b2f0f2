"""Store churn model bundles as four Parquet tables, readable from any Spark session or SQL engine.

``model_bundles`` is the catalog, ``model_slots`` holds the preprocessing parameters, ``model_nodes`` the trees (the
root is node 1, and node k has children 2k and 2k + 1) and ``model_units`` the network layers. Trained and deployed
models use the same tables, so every scoring and explanation job accepts both. Training writes each bundle to its own
partition; slots with a null bundle are shared by all bundles. A calibrated bundle is stored as the models
``<name>.0``, ``<name>.1`` and so on, with their calibration maps in the catalog.
"""

import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import count, groupby, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from holdfast.models.calibrated import CalibratedModel, CalibrationMap
from holdfast.models.model import Bundle, DenseLayers, Model, Trees
from holdfast.models.preparation import MAX_SLOTS, Preparation
from holdfast.models.scoring import FINAL_BUNDLE_NAME, UnknownModelError, share
from holdfast.models.tree_table import CHUNK_SCHEMA, NodeRows, TreeTable
from holdfast.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    path_exists,
    ship_package,
    create_small_df,
)
from holdfast.schema import TABLE_SCHEMAS
from holdfast.sources.sinks import write_parquet

MAX_BUNDLES = 100
MAX_UNITS = 10_000
_SCHEMAS = TABLE_SCHEMAS | {
    "model_slots": f"{TABLE_SCHEMAS['model_slots']}, bundle string"
}
_CATALOG_SCHEMA = f"""{TABLE_SCHEMAS["model_bundles"]}, family string, model_rank int, metrics map<string, double>,
    best_params map<string, string>, usage_weights map<string, double>,
    calibration array<struct<base_margin: double, slope: double, intercept: double,
        margins: array<double>, levels: array<double>>>"""


def read_catalog(spark: SparkSession, store: str) -> DataFrame:
    """Read the catalog, one row per bundle. Rank, family and metrics are null if the store does not record them."""
    path = f"{store}/model_bundles.parquet"
    if not path_exists(spark, path):
        raise UnknownModelError(
            f"There are no models in {store}; run a training job first."
        )
    return spark.read.schema(_CATALOG_SCHEMA).parquet(path)


def _read_catalog_entries(spark: SparkSession, store: str) -> dict[str, Row]:
    rows = collect_bounded(read_catalog(spark, store), MAX_BUNDLES, "bundles")
    return {
        row.bundle: row
        for row in sorted(rows, key=lambda row: (row.model_rank or 0, row.bundle))
    }


def list_candidate_names(spark: SparkSession, store: str) -> list[str]:
    """List candidate names in leaderboard order, excluding the final bundle, which is loaded by default."""
    return [
        name
        for name in _read_catalog_entries(spark, store)
        if name != FINAL_BUNDLE_NAME
    ]


def _read_bundle_rows(
    spark: SparkSession, store: str, table: str, name: str
) -> DataFrame:
    df = spark.read.schema(_SCHEMAS[table]).parquet(f"{store}/{table}.parquet")
    return df.filter((col("bundle") == name) | col("bundle").isNull())


def _get_slot_names(preparation: Preparation) -> pa.Array:
    return pa.array([slot.slot for slot in preparation.slots])


def _to_node_rows(slot_names: pa.Array, rows: pa.Table | pa.RecordBatch) -> NodeRows:
    slot_indices = pc.index_in(rows["slot"], slot_names).fill_null(0)
    thresholds = pc.if_else(rows["is_leaf"], np.inf, rows["cut"])
    nodes = NodeRows(
        *map(
            np.array,
            (
                rows["tree_no"],
                rows["node_no"],
                slot_indices,
                thresholds,
                rows["leaf_value"],
                rows["cover"],
            ),
        )
    )
    return nodes._replace(value=nodes.value[:, None])


def _read_trees(
    nodes_df: DataFrame, preparation: Preparation, base: np.ndarray, averaged: bool
) -> Trees | TreeTable:
    to_nodes = partial(_to_node_rows, _get_slot_names(preparation))
    num_nodes, num_trees = nodes_df.selectExpr(
        "count(*)", "count_if(node_no = 1)"
    ).first()
    if TreeTable.fits_a_task(num_nodes):
        return to_nodes(nodes_df.drop("bundle", "node_id").toArrow()).as_trees(
            base, averaged
        )
    ship_package(nodes_df.sparkSession)
    chunks_df = nodes_df.mapInArrow(
        lambda batches: (to_nodes(batch).as_chunk(float) for batch in batches),
        CHUNK_SCHEMA,
    )
    return TreeTable(materialize(chunks_df), num_trees, base, averaged)


def _read_layers(units_df: DataFrame) -> DenseLayers:
    units = sorted(
        collect_bounded(units_df, MAX_UNITS, "network units"),
        key=lambda unit: (unit.layer_no, unit.unit_no),
    )
    layers = [
        list(layer) for _, layer in groupby(units, key=lambda unit: unit.layer_no)
    ]
    weights = [np.array([unit.weights for unit in layer]) for layer in layers]
    return DenseLayers(
        weights, [np.array([unit.bias for unit in layer]) for layer in layers]
    )


def _read_model(
    spark: SparkSession, store: str, entry: Row, name: str, base_margin: float
) -> Model:
    slots = collect_bounded(
        _read_bundle_rows(spark, store, "model_slots", name), MAX_SLOTS, "slots"
    )
    preparation = Preparation.from_rows(slots, entry.usage_weights)
    is_forest = entry.kind == "forest"
    if entry.kind == "network":
        core = _read_layers(_read_bundle_rows(spark, store, "model_units", name))
    else:
        base = np.array([0.0 if is_forest else base_margin])
        core = _read_trees(
            _read_bundle_rows(spark, store, "model_nodes", name),
            preparation,
            base,
            is_forest,
        )
    return Model(preparation, core, "identity" if is_forest else "logistic")


def _read_bundle(spark: SparkSession, store: str, entry: Row) -> Bundle:
    read_model = partial(_read_model, spark, store, entry)
    if entry.calibration:
        members = [
            read_model(f"{entry.bundle}.{fold}", params.base_margin)
            for fold, params in enumerate(entry.calibration)
        ]
        model = CalibratedModel(
            members, [CalibrationMap(*params[1:]) for params in entry.calibration]
        )
    else:
        model = read_model(entry.bundle, entry.base_margin)
    metadata = entry.family, entry.metrics or {}, entry.best_params or {}
    return Bundle(
        entry.model_name, entry.model_label, model, entry.threshold, *metadata
    )


def load_bundle(spark: SparkSession, store: str, name: str | None = None) -> Bundle:
    """Load the bundle called ``name``, or the final bundle if no name is given."""
    entries = _read_catalog_entries(spark, store)
    bundle_name = FINAL_BUNDLE_NAME if name is None else name
    if bundle_name not in entries:
        raise UnknownModelError(
            f"There is no bundle {bundle_name!r} in {store}; it has {list(entries)}."
        )
    return _read_bundle(spark, store, entries[bundle_name])


def load_bundles(spark: SparkSession, store: str) -> dict[str, Bundle]:
    """Load all bundles, keyed by name, including the final bundle if present."""
    entries = _read_catalog_entries(spark, store)
    if not entries:
        raise UnknownModelError(
            f"There are no models in {store}; run a training job first."
        )
    readers = [partial(_read_bundle, spark, store, entry) for entry in entries.values()]
    return dict(zip(entries, run_concurrently(spark, *readers)))


def _build_node_table(spark: SparkSession, model: Model) -> DataFrame:
    """Build one row per tree node. A forest has millions of nodes, so executors expand them from the compact arrays."""
    slot_names = _get_slot_names(model.preparation)

    def to_record_batch(nodes: NodeRows) -> pa.RecordBatch:
        is_leaf = nodes.cut == np.inf
        columns = {
            "node_id": nodes.keys(),
            "bundle": pa.nulls(len(is_leaf), pa.string()),
            "tree_no": nodes.tree_no.astype(np.int32),
            "node_no": nodes.node_no.astype(np.int32),
            "is_leaf": is_leaf,
            "slot": pc.if_else(is_leaf, "", slot_names.take(nodes.slot)),
            "cut": np.where(is_leaf, 0.0, nodes.cut.astype(float)),
            "leaf_value": np.where(is_leaf, nodes.value[:, 0].astype(float), 0.0),
            "cover": nodes.cover.astype(np.int64),
        }
        return pa.record_batch(columns)

    schema = TABLE_SCHEMAS["model_nodes"]
    if isinstance(model.core, TreeTable):
        return model.core.chunks.mapInArrow(
            lambda batches: map(to_record_batch, NodeRows.by_chunk(batches)), schema
        )
    broadcast_trees = share(spark, model.core)

    def expand_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(NodeRows.of_tree(broadcast_trees.value, tree_no))
            for batch in batches
            for tree_no in batch["id"].to_pylist()
        )

    return spark.range(model.core.count).mapInArrow(expand_trees, schema)


def _unit_table(spark: SparkSession, layers: DenseLayers) -> DataFrame:
    units = (
        {
            "layer_no": layer_no,
            "unit_no": unit_no,
            "bias": float(bias),
            "weights": weights.tolist(),
        }
        for layer_no, layer in enumerate(zip(layers.weights, layers.biases), start=1)
        for unit_no, (weights, bias) in enumerate(zip(*layer))
    )
    units_with_ids = (unit | {"unit_id": unit_id} for unit_id, unit in enumerate(units))
    return create_small_df(
        spark, units_with_ids, TABLE_SCHEMAS["model_units"]
    ).coalesce(1)


def _write_model(spark: SparkSession, store: str, name: str, model: Model) -> None:
    slots = (slot._asdict() for slot in model.preparation.slots)
    tables = {
        "model_slots": create_small_df(
            spark, slots, TABLE_SCHEMAS["model_slots"]
        ).coalesce(1)
    }
    if isinstance(model.core, DenseLayers):
        tables["model_units"] = _unit_table(spark, model.core)
    else:
        tables["model_nodes"] = _build_node_table(spark, model)
    for table in ("model_slots", "model_nodes", "model_units"):
        df = (
            tables[table]
            if table in tables
            else create_small_df(spark, [], TABLE_SCHEMAS[table])
        )
        write_parquet(df.drop("bundle"), f"{store}/{table}.parquet/bundle={name}")


def _get_models_to_store(name: str, bundle: Bundle) -> dict[str, Model]:
    if isinstance(bundle.model, CalibratedModel):
        return {
            f"{name}.{fold}": member for fold, member in enumerate(bundle.model.members)
        }
    return {name: bundle.model}


def _build_catalog_entry(name: str, bundle: Bundle) -> dict:
    members = bundle.model.members
    core = members[0].core
    is_network = isinstance(members[0].core, DenseLayers)
    base_margins = [
        {"base_margin": 0.0 if is_network else float(member.core.base[0])}
        for member in members
    ]
    entry = {
        "bundle": name,
        "model_label": bundle.label,
        "kind": "network" if is_network else "forest" if core.averaged else "boosting",
        "usage_weights": members[0].preparation.usage_weights,
    }
    if isinstance(bundle.model, CalibratedModel):
        entry["calibration"] = [
            base | vars(calibration_map)
            for base, calibration_map in zip(base_margins, bundle.model.maps)
        ]
    return vars(bundle) | base_margins[0] | entry


def _write_catalog(spark: SparkSession, store: str, entries: list[dict]) -> None:
    ranks = count(1)
    ranked_entries = (
        entry
        | {"model_rank": None if entry["bundle"] == FINAL_BUNDLE_NAME else next(ranks)}
        for entry in entries
    )
    write_parquet(
        create_small_df(spark, ranked_entries, _CATALOG_SCHEMA).coalesce(1),
        f"{store}/model_bundles.parquet",
    )


def save_bundles(
    spark: SparkSession, store: str, bundles: Mapping[str, Bundle]
) -> None:
    """Upsert ``bundles``, given in leaderboard order, into the store by name. Other stored bundles are retained."""
    if invalid_names := [name for name in bundles if not re.fullmatch(r"[\w-]+", name)]:
        raise ValueError(
            f"Bundle names may have letters, digits, underscores and hyphens, unlike {invalid_names}."
        )
    retained_entries = []
    if path_exists(spark, f"{store}/model_bundles.parquet"):
        retained_entries = [
            entry.asDict(True)
            for name, entry in _read_catalog_entries(spark, store).items()
            if name not in bundles
        ]
        # Remove replaced bundles from the catalog first, so an interrupted save never serves a mix of old and new tables.
        _write_catalog(spark, store, retained_entries)
    named_models = [
        item
        for name, bundle in bundles.items()
        for item in _get_models_to_store(name, bundle).items()
    ]
    run_concurrently(
        spark, *(partial(_write_model, spark, store, *item) for item in named_models)
    )
    _write_catalog(
        spark,
        store,
        [*starmap(_build_catalog_entry, bundles.items()), *retained_entries],
    )
