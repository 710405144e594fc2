"""Small input tables full of awkward rows. All values, the corrupted ones included, are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from orderloom.schemas import EVENT_FIELDS, INPUT_TABLES
from tests.support import ABSENT, make_arrow_table, event, fact, line

_TIMES = (
    "2026-04-01T23:59:59.999-11:00",
    "2026-04-02T00:00:00+14:00",
    "2026-04-05T02:30:00",
    "2026-05-01T10:00:00Z",
    "2026-05-01T10:00:01Z",
    "2025-01-15T08:00:00Z",
    "1969-12-31T23:59:59.5Z",
    "2026-04-01",
    "2026-04-01 10:00:00",
    "2026-04-01T24:00:00Z",
    "2026-02-30T10:00:00Z",
    "",
    None,
)
_EVENT_FAULTS = {
    "event_id": (None, "", "E1", "E1", "E2", "e1", "E900"),
    "order_id": (None, "", "O1", "O1", "O2", " O1", "O900", "O901"),
    "customer_id": (None, "", "C2", "C3", "C4", "C8", "c1"),
    "product_id": (None, "", "P2", "P3", "P4", "P8", "P1 "),
    "event_time": _TIMES,
    "ingested_at": _TIMES,
    "status": (None, "returned", "returned", "returned", "cancelled", "Completed", ""),
    "revenue": (
        None,
        0.0,
        -0.001,
        0.125,
        19.9951,
        float("nan"),
        float("inf"),
        1e16,
        9e12,
    ),
    "quantity": (None, 0, -1, 1, 2**31 - 1, 2**31),
}
_JSON_FAULTS = (
    ABSENT,
    None,
    True,
    7,
    2.0,
    2.7,
    -0.001,
    1e30,
    2**33,
    "",
    "3",
    " 12.5 ",
    "2.7",
    [1],
    {"status": "x"},
)
_MALFORMED_LINES = (
    "",
    " \t",
    "null",
    "42",
    "[]",
    "{}",
    "timeout",
    '{"event_id": "E1',
    "{'event_id': 'E1'}",
)
_EXPORT_VALUES = {
    "order_id": ("X1", "X1", "X2", "X3", "", None),
    "event_id": ("Y1", None),
    "customer_id": ("C1", "C1", "C2", "C3", "C8", " C1", "", None),
    "product_id": ("P1", "P1", "P2", "P3", "P4", "P8", None),
    "order_date": (
        "2025-01-01",
        " 2025-01-02 ",
        "2025-02-30",
        "2025-1-1",
        "2025-01-01\n",
        "1500-03-01",
        None,
    ),
    "status": ("completed", " Returned ", "ANNULÉ", "completed\t", None),
    "revenue": (
        "1.00",
        "1.01",
        " +2.005 ",
        "-0.001",
        "-0.00",
        "1e3",
        ".5",
        "\t1",
        "9" * 16,
        "-" + "9" * 20,
        None,
    ),
    "quantity": ("1", " 3 ", "-1", "2.0", "2147483647", "2147483648", "٣", "", None),
}
_LABELS = (
    "Coast",
    " Coast ",
    "coast",
    "Coast\t",
    'Vale, "East"\nend\\',
    "Río 📦",
    "  ",
    "",
    None,
)


def _make_edge_case_rows() -> dict[str, list]:
    rng = random.Random(5)

    def random_date(span_days: int) -> date:
        return date(2024, 11, 20) + timedelta(days=rng.randrange(span_days))

    def add_seq_and_shuffle(records: list[dict]) -> list[dict]:
        numbered = [
            {"seq": index * 2**55 - 2**62 + index % 3, **record}
            for index, record in enumerate(records)
        ]
        return rng.sample(numbered, len(numbered))

    def sample_faults() -> dict:
        return {
            name: rng.choice(_EVENT_FAULTS[name])
            for name in rng.sample(EVENT_FIELDS, rng.randrange(4))
        }

    chained_events = [
        event(300 + step // 2, order_id=f"O{300 + (step + 1) // 2}")
        for step in range(24)
    ]
    events = (
        [event(rng.randrange(150), **sample_faults()) for _ in range(230)]
        + chained_events
        + [event(7)] * 110
    )
    rng.shuffle(events)

    type_faults = [(name, value) for name in EVENT_FIELDS for value in _JSON_FAULTS]
    lines = [
        line(100 + number, **{name: value})
        for number, (name, value) in enumerate(type_faults)
    ]
    lines += [
        *_MALFORMED_LINES,
        line(1) + " x",
        line(1) + line(2),
        f"[{line(3)}]",
        line(4, revenue=float("nan")),
    ]
    lines += [
        line(5, ingested_at=None),
        line(5),
        line(5, quantity=0),
        line(6, note="包装   📦"),
        *[line(7)] * 70,
    ]
    lines += [
        line(8)[:-1] + ', "tag": 1, "tag": {"a": 1, "a": 2}}',
        line(9, event_id="line-3", status="lost"),
    ]
    rng.shuffle(lines)

    def make_feed_rows(
        key_column: str, key_values: tuple, **column_values: tuple
    ) -> list[dict]:
        choices = {key_column: key_values, **column_values}
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(40)
        ]
        return add_seq_and_shuffle(
            [
                {
                    "delivered_on": random_date(12)
                    + timedelta(days=rng.choice((0, 60))),
                    **row,
                }
                for row in rows
            ]
        )

    facts = [
        fact(
            900 + number,
            (random_date(75) + timedelta(days=rng.choice((0, 0, 150)))).isoformat(),
            revenue=rng.choice(
                (
                    "0.00",
                    "0.01",
                    "1.00",
                    "1.01",
                    "5.00",
                    "25.00",
                    "25.01",
                    "-3.50",
                    "900000.00",
                )
            ),
            status=rng.choice(
                ("completed",) * 5 + ("returned", "returned", "cancelled", "Completed")
            ),
            customer=rng.choice(
                ("C1", "C1", "C2", "C3", "", "📦", "～", f"N{rng.randrange(30)}")
            ),
            product=rng.choice(("P1", "P1", "P2", "P3", "P4", f"Q{rng.randrange(12)}")),
            quantity=rng.choice((1, 1, 2, 3, 0)),
        )
        for number in range(300)
    ]
    return {
        "order_events": add_seq_and_shuffle(events),
        "event_lines": add_seq_and_shuffle(
            [
                {"batch_no": (2, 10)[index // 130], "line": text}
                for index, text in enumerate(lines)
            ]
        ),
        "order_export": [
            {name: rng.choice(values) for name, values in _EXPORT_VALUES.items()}
            for _ in range(150)
        ]
        * 2,
        "customer_feed": make_feed_rows(
            "customer_id",
            ("C1", "C1", "C2", "C8", "", None),
            region=_LABELS,
            segment=_LABELS[-3:],
        ),
        "product_feed": make_feed_rows(
            "product_id",
            ("P1", "P1", "P2", "P8", None),
            category=_LABELS,
            unit_cost=_EXPORT_VALUES["revenue"],
        ),
        "fact_orders": [
            (row[0], None, *row[2:]) if index % 50 == 1 else row
            for index, row in enumerate(facts)
        ],
        "dim_customer": list(
            zip(
                ("C1", "C2", "C3", "C4", ""),
                _LABELS[4:],
                ("Trade", " Trade ", None, "", "Trade\t"),
            )
        ),
        "dim_product": [
            ("P1", 'Screens 27", wide', Decimal("12.50")),
            ("P2", " Toys ", None),
            ("P3", None, Decimal("0.00")),
            ("P4", "", Decimal("99999999999.99")),
        ],
    }


def write_tables(output_dir: Path, rows: dict[str, list] | None = None) -> str:
    """Write all input tables as Parquet from ``rows``, which defaults to the edge-case rows."""
    rows = _make_edge_case_rows() if rows is None else rows
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
