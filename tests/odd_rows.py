"""Edge-case rows that are rare in real tables. All data, including corrupt values, is synthetic."""

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from basketcast.models.parameters import BASELINE_PARAMS, TUNED_PARAMETERS
from basketcast.schema import FACTORS, MEASURES
from tests.support import session

NULL_FIELDS = dict.fromkeys([*MEASURES, *FACTORS, "session_id"])

SESSIONS = [
    session(1, price=inf, engagement_score=-inf, ab_bucket=nan),
    session(2, **NULL_FIELDS, purchase=1),
    session(3, **NULL_FIELDS | {"gender": 1}),
    session(4, purchase=2, day_index=-3, discount=150, price=0.0),
    session(5, purchase=None, day_index=None, price=0.0),
    session(
        6, purchase=1, time_of_day="m\norning", payment_method="Pay\N{EM SPACE}Pal"
    ),
    session(
        7,
        device_type="a`b.c 'd'",
        referral_source="search\rengine",
        pm_rs_combo=" NaN\t",
    ),
    session(
        8,
        purchase=1,
        device_type="\N{HEADPHONE}",
        referral_source="\N{FULLWIDTH TILDE}",
    ),
    session(9, purchase=1, price=1e9, reviews_read=10**12, campaign_period=None),
    session(-10, purchase=1, day_index=0, price_sine=0.00003),
    session(2**62, day_index=25, campaign_period=False),
]
DUPLICATE_SESSIONS = [session(11, purchase=1, age=None, price=777.0)] * 12
NEAR_DUPLICATE_SESSIONS = [
    session(20 + n, age=40 + n % 2, price=777.0) for n in range(14)
]

SCORE_BY_ID = {
    1: inf,
    2: 0.57,
    3: 0.3,
    4: 0.5,
    5: 0.5,
    6: 1.5,
    7: -0.2,
    8: 1.0,
    11: 0.69,
}
SCORES = [{"id": id, "purchase_proba": score} for id, score in SCORE_BY_ID.items()]


def _make_feed_record(
    feed_id: int, received_at: str, updated_at: str, row: dict
) -> dict:
    timestamps = {"received_at": received_at, "updated_at": updated_at}
    return (
        {"feed_id": feed_id}
        | {k: datetime.fromisoformat(t) for k, t in timestamps.items()}
        | row
    )


FEED_RECORDS = [
    _make_feed_record(1, "2025-03-30 03:30", "2025-03-30 02:30", session(1, price=nan)),
    _make_feed_record(
        2, "2025-03-31 00:00", "2025-03-30 02:30", session(1, price=None)
    ),
    _make_feed_record(3, "2025-03-31 00:00", "2025-03-30 02:30", session(1, price=inf)),
    _make_feed_record(4, "2026-01-01 00:00", "2025-03-01 00:00", session(1, price=5.0)),
    _make_feed_record(
        5,
        "2025-05-20 23:59:59.999999",
        "2025-05-20 22:59:59",
        session(11, **NULL_FIELDS),
    ),
    _make_feed_record(
        6, "2025-05-21 08:00", "2025-05-21 08:00", session(12, device_type="Watch")
    ),
    _make_feed_record(
        7, "2025-06-01 08:00", "2025-05-21 08:00", session(12, device_type="watch")
    ),
]

CSV_FILES = {
    "odd 100%+a=b:c.csv": [
        'price,"id",note,age,campaign_period,device_type',
        '1.5e2, +7 ,x,34.0,tRuE," a,""b"" "',
        '.5,9007199254740993.0,,3.4e1,"NA",n/a ',
        "",
        'price,"id",note,age,campaign_period,device_type',
        "1,8,x,34.5,yes,Mobile",
        "inf,9,x,1,true,Mobile",
        "1e999,9,x,1,true,Mobile",
        "0x10,NULL,x,1,true,Mobile",
        "1,#N/A N/A,x,1,true,Mobile",
        "1,9223372036854775808,x,1,true,Mobile",
        "1,10,x,1, true,Mobile",
        '1,11,x,1,true,"Mobile',
        '1,12,x,1,true,"Mob"ile',
        '1,13,x,1,true,Mob"ile',
        "1,14,x,1,true",
        "1,15,x,1,true,Mobile,",
        "5.,16,x,-0,FALSE,with\rreturn",
        " ",
    ],
    "header_only.csv": ["id,purchase"],
    "": ["id,session_id", '21,""""', '22,","', '23,"' + '"",' * 3000 + '"'],
    "no_id.csv": ["age", "30", "99999999999999999999"],
    "headless.csv": [None, "id,age", "1,30", ""],
}
CSV_LINES = [
    {
        "line_id": 100 * file_index + line_no,
        "file_name": name,
        "line_no": line_no,
        "line_text": line,
    }
    for file_index, (name, lines) in enumerate(CSV_FILES.items())
    for line_no, line in enumerate(lines, start=1)
    if line is not None
]


def _make_node(tree_no: int, node_no: int, value: float, *split) -> dict:
    feature, missing_left = split or (None, False)
    node = {
        "tree_no": tree_no,
        "node_no": node_no,
        "is_leaf": not split,
        "feature": feature,
    }
    return node | {
        "node_value": value,
        "missing_left": missing_left,
        "gain": 900.0 * bool(split),
    }


TREES = [
    _make_node(500, 1, 0.25),
    _make_node(502, 1, 0.5, "no_such_feature", True),
    _make_node(502, 2, 0.5, None, False),
    _make_node(502, 5, -0.125),
    _make_node(503, 1, 50.0, "price", False),
    _make_node(503, 3, 0.5),
    _make_node(504, 2, 9.0),
    _make_node(505, 1, 0.5, "device_type_", True),
    _make_node(505, 2, 0.1),
    _make_node(505, 3, -0.1),
]
NODES = [{"model_id": model_id} | node for model_id in (0, 3) for node in TREES]

FOLD_SCORES = [
    None,
    [],
    [0.99] * 6,
    [0.99] * 4 + [nan],
    [0.99, inf, 0.99, 0.99, 0.99],
    [0.7] * 5,
]
FOLD_SCORES += [[0.7 + 1e-12] * 5, [0.6, 0.8, 0.7, 0.7, 0.7]]
TRIALS = [
    {"trial_id": trial_id, "study_id": 1, "fold_f1": scores}
    | dict(zip(TUNED_PARAMETERS, BASELINE_PARAMS.tuned_values()))
    for trial_id, scores in enumerate(FOLD_SCORES)
]
FEATURE_SUBSETS = [
    {
        "subset_id": 10 * run_id + n,
        "run_id": run_id,
        "model_id": model_id,
        "n_features": n_features,
        "fold_f1": f1,
    }
    for run_id, model_id, n_features in [(1, 3, -1), (2, 99, 5), (3, 0, 50)]
    for n, f1 in enumerate(FOLD_SCORES)
]

EDGE_CASE_ROWS_BY_TABLE = {
    "train_sessions": SESSIONS + DUPLICATE_SESSIONS + NEAR_DUPLICATE_SESSIONS,
    "test_sessions": [
        *SESSIONS,
        DUPLICATE_SESSIONS[0],
        session(12, device_type="Watch", price=None),
    ],
    "session_feed": FEED_RECORDS,
    "session_csv_lines": CSV_LINES,
    "train_scores": SCORES + SCORES,
    "test_scores": SCORES,
    "model_nodes": NODES,
    "search_trials": TRIALS + TRIALS,
    "subset_trials": FEATURE_SUBSETS,
}


def add_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    """Copy the session tables to the target directory, appending the edge-case rows."""
    for name, rows in EDGE_CASE_ROWS_BY_TABLE.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, target_dir / f"{name}.parquet")
