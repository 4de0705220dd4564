"""Helpers for writing small synthetic tables that cover the edge cases their schemas allow."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from demandcast.sources.schemas import CATEGORIES, CSV_HEADERS, TABLES
from demandcast.sources.tables import table_path
from tests.helpers import NAN, make_arrow_table

CELLS = (
    ["qp02z1"] * 8
    + "qp02z3 qp02z4 qp02z6 qp08b1 qp08b3 000000 zzzzzz bpbpbp 7zzzzz s00000 kpbpbp ebpbpb".split()
)
CATEGORY_VALUES = [
    None,
    "",
    " ",
    "Missing",
    "a",
    "A",
    "a,b",
    'say "a"',
    "two\nlines",
    "é",
    "é",
    "ｆ",
    "🌧",
    "x" * 3000,
]
DEMAND_LEVELS = [0.0, 0.05, 0.1, 0.1, 0.35, 0.8, 0.85, 0.9, 0.98, 0.99, 1.0, 1.0]
PREDICTION_VALUES = [*DEMAND_LEVELS, None, NAN, -0.01, 1.02]


def write_tables(folder, **rows):
    """Write every table to Parquet, leaving it empty unless rows are passed under its name."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def write_edge_case_tables(folder, seed=11):
    """Write tables with ties, boundary values, key skew, outlier days, negative and huge IDs, and boundary geohashes."""
    rng = random.Random(seed)

    def make_ids(count):
        return [i * (-1, 1, 2**53 + 1)[i % 3] for i in range(count)]

    def sample_value(choices):
        return rng.choice([rng.choice(choices), rng.random()])

    def make_row(row_id):
        return {
            "row_id": row_id,
            "geohash": rng.choice(CELLS),
            "day_no": rng.choice([47, 48, 48, 48, 49, 49, 50]),
            "time_text": f"{rng.choice(['0', '00', '1', '2', '02', '3', '13', '14', '23'])}:{rng.randrange(60)}",
            "demand": sample_value(DEMAND_LEVELS),
            "lanes": rng.choice([None, -1, 0, 2]),
            "temperature": rng.choice(
                [None, NAN, NAN, -1.0, 0.0, 12.5, 1e6, rng.random()]
            ),
            **{name: rng.choice(CATEGORY_VALUES) for name in CATEGORIES},
        }

    def make_demand_rows(choices, count=50):
        return [
            (row_id, sample_value(choices))
            for row_id in rng.sample(make_ids(70), count)
        ]

    def add_duplicates(rows):
        return rows + rng.choices(rows[:5], k=30)

    def make_message(message_id):
        received_at = datetime(2025, 2, 17) + timedelta(
            hours=rng.choice([1, 3, 24, 26])
        )
        demand = rng.choice([None, 0.5, rng.random()])
        return {
            **make_row(rng.choice(make_ids(450))),
            "message_id": message_id,
            "received_at": received_at,
            "demand": demand,
        }

    header = ",".join(CSV_HEADERS.values())
    lines = [
        ("", 1, header),
        ("a/b=c", 1, header),
        ("a/b=c", 2, None),
        ("a/b=c", 3, '-1,s00000,-5,0:0,1e0,,,"",",",,'),
    ]
    candidate_rows = [
        (row_id, name, demand)
        for name in ("", "a", "A", "1")
        for row_id, demand in make_demand_rows(PREDICTION_VALUES)
        + make_demand_rows(PREDICTION_VALUES)
    ]
    candidate_rows += [
        (0, "blank", NAN),
        (0, "single", 0.5),
        *[(row_id, "flat", 0.1) for row_id in make_ids(9)] * 3,
    ]
    return write_tables(
        folder,
        train_panel=[make_row(row_id) for row_id in make_ids(400)],
        score_panel=[make_row(row_id) for row_id in make_ids(59)]
        + [{**make_row(make_ids(60)[-1]), "geohash": "u4pruy"}],
        panel_lines=[(i, *line) for i, line in enumerate(lines)],
        demand_feed=add_duplicates(
            [make_message(message_id) for message_id in make_ids(300)]
        ),
        anchor_preds=[(row_id, sample_value(DEMAND_LEVELS)) for row_id in make_ids(60)],
        early_preds=[(row_id, sample_value(DEMAND_LEVELS)) for row_id in make_ids(60)],
        stack_preds=add_duplicates(make_demand_rows(PREDICTION_VALUES)),
        specialist_preds=add_duplicates(make_demand_rows(PREDICTION_VALUES)),
        candidate_preds=candidate_rows,
        fold_preds=[
            (row_id, rng.choice([0, 1, 3]), sample_value(DEMAND_LEVELS))
            for row_id in rng.sample(make_ids(450), 300)
        ],
        late_labels=make_demand_rows(DEMAND_LEVELS),
    )
