"""Build a copy of the sample tables with injected edge cases. All modifications are synthetic test data."""

import math
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.schema import FEATURES, TABLE_SCHEMAS

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    "it's",
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
]
EDGE_CASE_TEXTS += ["${x}", "#x", "NA"]


def _add_customer_edge_cases(rows: list[dict]) -> list[dict]:
    for i, row in enumerate(rows):
        row.update(
            escalations=2,
            features_used=4,
            marketing_click_rate=None,
            complaint_type=None,
            gender="F",
        )
        row["discount_applied"] = "Yes" if i % 2 else "No"
        if i % 9 == 0:
            row["customer_segment"] = EDGE_CASE_TEXTS[i // 9 % len(EDGE_CASE_TEXTS)]
        # referral_count varies overall but is constant where avg_resolution_time is not null.
        if row["avg_resolution_time"] is not None:
            row["referral_count"] = 1
    rows[1].update(dict.fromkeys(FEATURES))
    rows[2].update(dict.fromkeys(FEATURES))
    rows[3].update(
        avg_session_time=math.inf,
        csat_score=-math.inf,
        usage_growth_rate=math.nan,
        tenure_months=0,
    )
    rows[4].update(total_revenue=-(10**7), monthly_fee=10**6, usage_growth_rate=-0.0)
    return rows


def _add_snapshot_edge_cases(rows: list[dict]) -> list[dict]:
    rows = list({row["snapshot_id"]: row for row in rows}.values())
    for i, row in enumerate(rows):
        row.update(gender="F", discount_applied="Yes" if i % 3 else "No")
        # Skew a third of the rows onto one customer and one timestamp, which falls in New York's DST gap.
        if i % 3 == 0:
            row.update(
                customer_id=rows[0]["customer_id"],
                snapshot_at=datetime(2025, 3, 9, 2, 30),
            )
    rows[1].update(
        dict.fromkeys(FEATURES),
        snapshot_at=datetime(2023, 11, 30, 23, 59, 59, 999999),
        churn=None,
    )
    rows[2].update(avg_session_time=-math.inf, customer_segment="it's", churn=7)
    rows[4].update(snapshot_at=datetime(2025, 5, 1), churn=0)
    return rows + [rows[5]] * (len(rows) // 2)


def _scores(rows: list[dict]) -> list[dict]:
    scores_by_release = {
        "only renewals": [(0.2, 0), (0.7, 0)],
        "only misses": [(0.0, 1), (1.0, 1)],
        "one score": [(0.5, 0), (0.5, 1), (0.5, 0)],
        "on the edges": [(step / 100, step % 3 == 0) for step in range(101)],
        "crowded": [
            (0.4 + step * 1e-9, step % 7 == 0 or step > 150) for step in range(200)
        ],
        "unusable": [
            (math.nan, 1),
            (1.5, 0),
            (-0.1, 1),
            (None, 0),
            (0.5, None),
            (0.5, 2),
        ],
    }
    cases = [
        (release, *score)
        for release, scores in scores_by_release.items()
        for score in scores
    ]
    edge_case_rows = [
        rows[0]
        | {"score_id": -i, "model_release": release, "probability": probability}
        | {"outcome": outcome if outcome is None else int(outcome)}
        | {"scored_at": datetime(2024, 3, 10) + timedelta(hours=i % 5)}
        for i, (release, probability, outcome) in enumerate(cases, start=1)
    ]
    return rows + edge_case_rows + [edge_case_rows[0]] * (len(rows) // 2)


def _add_estimate_edge_cases(rows: list[dict]) -> list[dict]:
    cases = [
        ("single", 1.0, 2.0),
        ("exact", 0.1, 0.1),
        ("exact", 0.1, 0.1),
        ("off", 0.1, 0.1),
        ("off", 0.1, 0.3),
    ]
    cases += [("off", math.inf, 1.0)]
    return rows + [
        rows[0]
        | {
            "estimate_id": -i,
            "model_name": name,
            "actual_value": actual,
            "predicted_value": predicted,
        }
        | {"actual_class": "Fort", "predicted_class": "fort"}
        for i, (name, actual, predicted) in enumerate(cases, start=1)
    ]


def write_edge_case_tables(source_dir, target_dir) -> None:
    transforms = {
        "subscribers": _add_customer_edge_cases,
        "subscriber_snapshots": _add_snapshot_edge_cases,
        "score_log": _scores,
        "estimate_log": _add_estimate_edge_cases,
    }
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = transforms.get(name, list)(table.to_pylist())
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], table.schema),
            f"{target_dir}/{name}.parquet",
        )
