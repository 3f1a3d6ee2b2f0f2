"""Per-record Shapley values and their aggregations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from holdfast.functions.sql import literal, string_array
from holdfast.operators.ordering import top_n_per_group
from holdfast.runtime import spread


def with_explanation(
    df: DataFrame, explain_udf: Callable[..., Column], inputs: Sequence[str | Column]
) -> DataFrame:
    """Apply ``explain_udf`` and append the fields of its struct result as columns.

    The UDF is expensive. It is marked nondeterministic only to stop the optimiser copying it into an inferred filter.
    """
    explained_df = spread(df).withColumn(
        "_explained", explain_udf.asNondeterministic()(*inputs)
    )
    return explained_df.select(*df.columns, "_explained.*")


@dataclass(frozen=True)
class Attributions:
    """Shapley values with one row per record: ``key``, the model ``output`` and a ``shap`` array indexed by player.

    Players are the features being attributed, sorted in code point order. A record's values sum to its output minus
    ``base_value``. Storing them in a single row lets per-record summaries run without a shuffle.
    """

    frame: DataFrame
    key: str
    players: Sequence[str]
    base_value: float

    def _player(self, index_expr: str) -> str:
        return f"{string_array(self.players)}[{index_expr}] as player"

    def long(self, *columns: str) -> DataFrame:
        """Explode to one row per record and ``player``. ``columns`` may reference ``place``, the player's index."""
        exploded_df = self.frame.selectExpr(
            "*", "posexplode(shap) as (place, shap_value)"
        )
        return exploded_df.selectExpr(
            self.key, self._player("place"), "shap_value", *columns
        )

    def of(self, player: str) -> str:
        """Return the SQL expression for a player's Shapley value, which is 0 if the model never uses the player."""
        return f"shap[{self.players.index(player)}]" if player in self.players else "0D"

    def importance(self) -> DataFrame:
        """Return the mean absolute Shapley value of each ``player`` across all records as ``shap_mean``."""
        grouped = self.frame.selectExpr("posexplode(shap) as (place, value)").groupBy(
            "place"
        )
        return grouped.agg(expr("avg(abs(value)) as shap_mean")).selectExpr(
            self._player("place"), "shap_mean"
        )

    def top_players(self, count: int = 15) -> DataFrame:
        """Return the top ``count`` players by ``importance``, with a ``rank`` column."""
        return top_n_per_group(
            self.importance(), [desc("shap_mean"), "player"], count, "rank"
        )

    def importance_by_group(self, groups_df: DataFrame) -> DataFrame:
        """Sum and rank ``importance`` by group, given a ``player`` to ``group`` mapping. Unused players add 0."""
        totals_df = (
            groups_df.join(self.importance(), "player", "left")
            .groupBy("group")
            .agg(
                expr("int(count(*)) as players"),
                expr("coalesce(sum(shap_mean), 0D) as importance"),
            )
        )
        return totals_df.withColumn(
            "rank", row_number().over(Window.orderBy(desc("importance"), "group"))
        )

    def strongest_per_record(self, count: int = 10) -> DataFrame:
        """Return each record's top ``count`` players by absolute Shapley value, with a ``rank`` column."""
        ordered = "sort_array(transform(shap, (value, place) -> (-abs(value) as size, place as place, value as value)))"
        top_df = self.frame.selectExpr(
            self.key, f"posexplode(slice({ordered}, 1, {count})) as (rank, entry)"
        )
        player_expr = self._player("entry.place")
        return top_df.selectExpr(
            self.key, "rank + 1 as rank", player_expr, "entry.value as shap_value"
        )

    def breakdown(self) -> DataFrame:
        """Split each ``output`` into ``base_value`` and positive (``push_up``) and negative (``push_down``) totals."""
        return self.frame.selectExpr(
            self.key,
            f"{literal(self.base_value)} as base_value",
            "aggregate(shap, 0D, (total, value) -> total + greatest(value, 0D)) as push_up",
            "aggregate(shap, 0D, (total, value) -> total + least(value, 0D)) as push_down",
            "output",
        )
