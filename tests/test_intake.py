"""Tests for strict and lenient parsing of exports and requests. The malformed lines and request bodies are synthetic."""

import json
import math
import random
import re

import pytest
from holdfast.sources import exports
from holdfast.sources.sinks import write_csv
from holdfast.sources.tables import read_feature_catalog, read_subscribers
from tests.helpers import assert_same_rows

CSV_COLUMN_TYPES = {
    "customer_id": "string",
    "note": "string",
    "count": "bigint",
    "rate": "double",
    "churn": "bigint",
}
ACCEPTED_LINES = {
    "c, Mixed Case ,3.0, 1.5 ,1": ("c", " Mixed Case ", 3, 1.5, 1),
    '"c","a, ""b""","-4","2e-1","0.0"': ("c", 'a, "b"', -4, 0.2, 0),
    'c,"NA",<NA>,nan,0': ("c", None, None, None, 0),
    'c,"",,,0': ("c", None, None, None, 0),
    "c, NA,+7,.5,0": ("c", " NA", 7, 0.5, 0),
    "c,na,9223372036854775807.0,5.,0": ("c", "na", 2**63 - 1, 5.0, 0),
    "c,x,1.2e1,-0,0": ("c", "x", 12, 0.0, 0),
    f'c,"{"long, " * 20_000}",0,0,0': ("c", "long, " * 20_000, 0, 0.0, 0),
}
REJECTED_LINES = {
    'c,"open,1,1,0': "unclosed or stray quote",
    'c,st"ray,1,1,0': "unclosed or stray quote",
    'c,"a"b,1,1,0': "unclosed or stray quote",
    "c,x,1,1": "4 fields instead of 5",
    "c,x,1,1,0,": "6 fields instead of 5",
    " ": "1 fields instead of 5",
    "c,x,3.5,1,0": "unreadable number in count",
    "c,x,3.00000000000000000000000001,1,0": "unreadable number in count",
    "c,x,9223372036854775808,1,0": "unreadable number in count",
    "c,x, ,1,0": "unreadable number in count",
    "c,x,1e999999999,1,0": "unreadable number in count",
    "c,x,1,Infinity,0": "unreadable number in rate",
    "c,x,1,1e999,0": "unreadable number in rate",
    "c,x,1,1.5d,0": "unreadable number in rate",
    "None,x,1,1,0": "no customer_id",
    "c,x,1,1,2": "churn is not 0 or 1",
    "c,x,1,1,": "churn is not 0 or 1",
}
DECIMAL_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?")
VALID_CUSTOMER_FIELDS = '"city":"x","age":20,"rate":1'


def body(customer_fields: str = "", top: str = "") -> str:
    """Build a valid JSON request body with extra customer and top-level fields, which come last to override defaults."""
    return (
        '{"customer":{'
        + ",".join(filter(None, [VALID_CUSTOMER_FIELDS, customer_fields]))
        + "}"
        + (top and f",{top}")
        + "}"
    )


VIOLATION_CASES = {
    body(): "",
    body('"age":"90.0","rate":"1e2","city":""', '"model_name":null'): "",
    body('"\\u0061ge":4.0e1,"city":"say \\"hi\\" \\\\"'): "",
    " \n" + body().replace(",", " ,\n") + "\n": "",
    body('"age":17,"rate":-0.1'): "age:range,rate:range",
    body('"age":20.5,"city":7,"rate":true'): "age:type,city:type,rate:type",
    body(
        '"age":null,"city":["x"],"rate":{"a":1,"a":2}'
    ): "age:type,city:type,rate:type",
    body('"age":" 20","rate":"NaN"'): "age:type,rate:type",
    body('"rate":1e999'): "rate:type",
    body('"Age":1,"z":1', '"z":2,"":3'): ":extra,Age:extra,z:extra",
    body(top='"model_name":2'): "model_name:type",
    body(top='"customer":{"age":20}'): "city:absent,rate:absent",
    body(top='"customer":"{}"'): "customer:type",
    '{"customer":null}': "customer:type",
    "{}": "customer:absent",
    **dict.fromkeys(
        [None, "", " ", "null", '"ping"', "7", f"[{body()}]", body()[:-1]], "body:type"
    ),
    **dict.fromkeys(
        [body() + " x", body() + "]", f"{body()},{body()}", body() + ',{"end":0}]'],
        "body:type",
    ),
    **dict.fromkeys(
        [body().replace('"', "'"), body('"rate":NaN'), body('"age":020')], "body:type"
    ),
}
COERCION_CASES = {
    '{"customer":{}}': ("usual", 40, 0.5, 3),
    body('"age":2.5,"city":12,"rate":null', '"trace":1'): ("12", 2, 0.5, 1),
    body('"age":"3.5","city":"~ $1 ","rate":"-7"'): ("~ $1 ", 4, -7.0, 0),
    body('"age":9223372036854775807,"extra":[]'): ("x", 2**63 - 1, 1.0, 0),
    body('"age":-0.4'): ("x", 0, 1.0, 0),
}
UNPARSABLE_BODIES = [
    body('"age":9223372036854775808'),
    body('"city":1.5'),
    body('"rate":""'),
    body('"age":false'),
    "[]",
    "{}",
]


def test_export_lines_are_accepted_rejected_or_skipped(spark):
    rows = [(2, text) for text in [*ACCEPTED_LINES, *REJECTED_LINES, ""]] + [
        (1, "a header")
    ]
    lines_df = spark.createDataFrame(rows, "line_no long, line_text string")
    parsed = {
        row.line_text: row
        for row in exports.parse_export_lines(lines_df, CSV_COLUMN_TYPES).collect()
    }
    assert {
        text: row[4:] for text, row in parsed.items() if row.status == "accepted"
    } == ACCEPTED_LINES
    assert {
        text: row.reason for text, row in parsed.items() if row.status == "rejected"
    } == REJECTED_LINES
    assert {text for text, row in parsed.items() if row.status == "skipped"} == {
        "",
        "a header",
    }


def bodies(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "body string")


def test_reads_directory_containing_only_subscribers_csv(spark, small_dir, tmp_path):
    customers_df = (
        read_subscribers(spark, small_dir).replace(math.nan, None).replace("", None)
    )
    write_csv(customers_df, str(tmp_path / "subscribers.csv"))
    assert_same_rows(
        read_subscribers(spark, str(tmp_path)).collect(), customers_df.collect()
    )
    assert_same_rows(
        *(
            read_feature_catalog(spark, data_dir).collect()
            for data_dir in (str(tmp_path), small_dir)
        )
    )

    (tmp_path / "subscribers.csv" / "more.csv").write_text("header\ntoo,short\n")
    with pytest.raises(ValueError, match="Line 2 of .*more.csv is unusable: 2 fields"):
        read_subscribers(spark, str(tmp_path))
