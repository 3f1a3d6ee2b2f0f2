"""SQL expression builders for strict parsing of numbers and JSON objects. Invalid input evaluates to null."""

from holdfast.functions.sql import literal

_DECIMAL_PATTERN = literal(r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z")
_ZERO_PATTERN = literal(r"\A[+-]?[0.]++([eE]|\z)")
_JSON_STRING_OR_FRACTION_PATTERN = literal(
    r'"((?:[^"\\]++|\\.)*+)"|(?<=[:\s])(-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}])'
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_EXACT_DECIMAL_TYPE = "decimal(38, 19)"

# Spark returns JSON members as strings, making "4" indistinguishable from 4. To preserve the type, every string in a
# document, including member names, is prefixed with this marker before parsing. Spark would also round-trip numbers
# with a fraction or exponent through a double, so those are converted to strings with the marker as a suffix.
_STRING_MARKER = "~"


def parse_double(expr: str) -> str:
    """Parse a finite decimal number, with an optional exponent, as a double."""
    value = f"try_cast({expr} as double)"
    return f"if({expr} rlike {_DECIMAL_PATTERN} and abs({value}) < double('inf'), {value}, null)"


def _parse_bigint(expr: str, decimal_expr: str) -> str:
    # Check the magnitude as a double first so that extreme exponents never reach decimal arithmetic.
    fallback = f"""case when abs(try_cast({expr} as double)) = 0 then 0L
        when abs(try_cast({expr} as double)) < 1e19D then try_cast({decimal_expr} as bigint) end"""
    return f"if({expr} rlike {_DECIMAL_PATTERN}, coalesce(try_cast({expr} as bigint), {fallback}), null)"


def parse_integer(expr: str) -> str:
    """Parse an integral decimal number, such as 3 or 3.0, as a 64-bit integer."""
    mantissa = f"regexp_extract({expr}, '[0-9.]+', 0)"
    scale = f"length(split_part({mantissa}, '.', 2))"
    digits = f"replace({mantissa}, '.', '')"
    trailing_zeros = f"length({digits}) - length(trim(trailing '0' from {digits}))"
    exponent = f"coalesce(try_cast(regexp_extract({expr}, '[eE](.*)') as double), 0)"
    is_integral = f"{expr} not rlike '[.eE]' or {expr} rlike {_ZERO_PATTERN} or {trailing_zeros} + {exponent} >= {scale}"
    return f"if({is_integral}, {_parse_bigint(expr, f'try_cast({expr} as {_EXACT_DECIMAL_TYPE})')}, null)"


def parse_rounded_integer(expr: str) -> str:
    """Parse a decimal number as a 64-bit integer, rounding half to even."""
    return _parse_bigint(expr, f"bround(try_cast({expr} as {_EXACT_DECIMAL_TYPE}))")


def add_string_marker(text: str) -> str:
    """Prefix a JSON string or member name with the string marker to match its parsed form."""
    return _STRING_MARKER + text


def parse_json_object(json_expr: str) -> str:
    """Parse a document containing exactly one JSON object into a map of its members, with string markers added.

    Spark ignores trailing content after a JSON value, so the document is wrapped in an array ending in a sentinel.
    The sentinel cannot occur in marked text and is only reached if there is no trailing content.
    """
    replacement = literal('"$2' + add_string_marker("$1") + '"')
    wrapped = f"""concat('[', regexp_replace({json_expr}, {_JSON_STRING_OR_FRACTION_PATTERN}, {replacement}), ',{{"end":0}}]')"""
    parsed = (
        f"from_json({wrapped}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"
    )
    return f"transform(array({parsed}), found -> if(get(found, 1)['end'] is not null, get(found, 0), null))[0]"


def get_json_member(members: str, name: str) -> str:
    """Look up a member's marked value in a ``parse_json_object`` result. For duplicate keys, use the last value."""
    reverse_position = f"array_position(reverse(map_keys({members})), {literal(add_string_marker(name))})"
    return f"get(map_values({members}), int(size({members}) - {reverse_position}))"


def is_json_object(value: str) -> str:
    """Check whether a member value is a JSON object."""
    return f"startswith({value}, '{{')"


def is_json_string(value: str) -> str:
    """Check whether a member value is a JSON string."""
    return f"startswith({value}, '{_STRING_MARKER}')"


def strip_string_marker(value: str) -> str:
    """Strip the marker, returning the contents of a string member or the JSON text of any other member."""
    return f"if({is_json_string(value)}, substr({value}, 2), trim(trailing '{_STRING_MARKER}' from {value}))"
