"""Helpers for building SQL expression strings.

Wide projections are written as SQL strings because each expression then costs a single JVM call, whereas the
Column API makes several calls per operator.
"""

from collections.abc import Iterable, Sequence


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Render a Python value as a SQL literal. Floats keep full precision and are typed as doubles, not decimals."""
    if value is None:
        return "null"
    if isinstance(value, str):
        # The dollar sign is escaped because Spark substitutes ${...} in SQL text before parsing it.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def typed_array(expressions: Iterable[str], element_type: str) -> str:
    """Build an array that has the given element type even when it is empty."""
    return f"cast(array({', '.join(expressions)}) as array<{element_type}>)"


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return typed_array(map(literal, values), "string")


def finite(column: str) -> str:
    """Cast a column to double, replacing NaN and infinite values with null."""
    value = f"double({quoted(column)})"
    return f"if(abs({value}) < double('inf'), {value}, null)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def bucket_index(value: str, edges: Sequence[float], inclusive: bool) -> str:
    """Count the ascending ``edges`` below ``value`` (or equal to it, if ``inclusive``) using binary search."""
    comparison_op = ">=" if inclusive else ">"

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        edge = literal(float(edges[mid]))
        return f"if({value} {comparison_op} {edge}, {build_search_expr(mid + 1, high)}, {build_search_expr(low, mid)})"

    return build_search_expr(0, len(edges))


def month_start(column: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(date({quoted(column)}), 'month')"


def week_start(column: str) -> str:
    """Truncate a timestamp to the Monday on or before its date."""
    return f"trunc(date({quoted(column)}), 'week')"
