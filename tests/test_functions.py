import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from orderloom.functions.money import (
    exact_percent,
    exact_ratio,
    price_per_unit,
    to_cents,
)
from orderloom.functions.orders import has_valid_revenue
from orderloom.functions.text import (
    is_negative_decimal,
    read_date,
    read_double,
    read_integer,
    read_money,
)
from orderloom.functions.times import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    format_epoch_hour,
    format_month_index,
    to_month_index,
    written_date,
)
from tests.support import make_df


def evaluate(spark, column_fn, values, dtype="string"):
    df = make_df(spark, f"value {dtype}", [(value,) for value in values])
    return dict(
        zip(values, (row[0] for row in df.select(column_fn(F.col("value"))).collect()))
    )


def rounded_quotient(numerator, denominator):
    with localcontext(prec=60):
        return (
            (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if denominator
            else None
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            read_money,
            {
                " 12.5 ": Decimal("12.50"),
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0." + "3" * 50: Decimal("0.33"),
            },
            [
                "1,204.50",
                "£1",
                "1e3",
                ".5",
                "5.",
                "\t1",
                "1\n",
                "9999999999999999.995",
                "NaN",
            ],
        ),
        (
            read_integer,
            {" +7 ": 7, "-2147483648": -(2**31), "007": 7},
            ["2.0", "2147483648", "4 pcs", "٣"],
        ),
        (
            read_double,
            {" 12.345 ": 12.345, "1e3": 1000.0, ".5": 0.5},
            ["NaN", "Infinity", "1d", "0x10"],
        ),
        (
            read_date,
            {" 2024-02-29 ": date(2024, 2, 29)},
            [
                "2025-02-29",
                "2025-01",
                "2025-1-1",
                "31/12/2025",
                "2025-01-01T00:00:00",
                "0000-01-01",
            ],
        ),
        (
            written_date,
            {
                "2026-01-01T23:30:00-11:00": date(2026, 1, 1),
                "2026-01-01?": date(2026, 1, 1),
            },
            [" 2026-01-01"],
        ),
    ],
)
def test_parsers_return_null_for_invalid_input(
    spark, configure, ansi, reader, readable, unreadable
):
    configure("spark.sql.ansi.enabled", ansi)
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert evaluate(spark, reader, list(expected)) == expected


def test_sign_is_checked_before_rounding(spark):
    expected = {
        "-0.001": True,
        " -5 ": True,
        "-" + "9" * 400: True,
        "-0.00": False,
        "-1x": False,
        "1": False,
        None: False,
    }
    assert evaluate(spark, is_negative_decimal, list(expected)) == expected


def test_revenue_must_be_non_negative_and_within_decimal_range(spark):
    values = [
        0.0,
        -0.0,
        9999999999999998.0,
        -0.001,
        1e16,
        float("nan"),
        float("inf"),
        None,
    ]
    df = make_df(spark, "revenue double", [(value,) for value in values])
    assert [row[0] for row in df.select(has_valid_revenue()).collect()] == [
        True
    ] * 3 + [False] * 5


def test_doubles_are_rounded_from_their_decimal_representation(spark):
    expected = {
        1.005: Decimal("1.01"),
        2.675: Decimal("2.68"),
        1e16: None,
        float("inf"): None,
    }
    assert evaluate(spark, to_cents, list(expected), "double") == expected


def test_ratios_round_exactly(spark):
    rng = random.Random(1)
    pairs = [("2.01", 2), ("-2.01", 2), ("2.01", -2), ("0.00", -3), ("5.00", 0)]
    pairs += [("49999999.99", 10**10), ("9" * 16 + ".99", 1)]
    pairs += [
        (Decimal(rng.randint(-(10**9), 10**9)) / 100, rng.randint(-400, 400))
        for _ in range(300)
    ]
    df = make_df(
        spark,
        "top decimal(18,2), bottom bigint",
        [(Decimal(num), denom) for num, denom in pairs],
    )
    actual = df.select(
        exact_ratio(df.top, df.bottom), exact_percent(df.top, df.bottom)
    ).collect()
    assert actual == [
        (rounded_quotient(num, denom), rounded_quotient(Decimal(num) * 100, denom))
        for num, denom in pairs
    ]

    positive_df = df.filter("top > 0 AND bottom > 0")
    assert positive_df.filter(
        price_per_unit(df.top, df.bottom) != exact_ratio(df.top, df.bottom)
    ).isEmpty()


def test_timestamp_parsing_applies_offsets_and_truncates_fractional_seconds(spark):
    valid_timestamps = [
        "2026-04-05T02:30:00",
        "2026-04-05T02:30:00.999Z",
        "2026-01-01T00:10:00+05:30",
        "1969-12-31T18:00:00.5-05:00",
    ]
    datetimes = {
        text: datetime.fromisoformat(text).replace(microsecond=0)
        for text in valid_timestamps
    }
    expected = {
        text: int(dt.replace(tzinfo=dt.tzinfo or timezone.utc).timestamp())
        for text, dt in datetimes.items()
    }
    expected |= dict.fromkeys(
        [
            "2026-04-05",
            "2026-04-05 02:30:00",
            "2026-02-30T00:00:00",
            "2026-04-05T24:00:00",
            None,
        ]
    )
    assert evaluate(spark, epoch_seconds, list(expected)) == expected

    hours = evaluate(
        spark,
        lambda col: format_epoch_hour(F.floor(epoch_seconds(col) / SECONDS_PER_HOUR)),
        valid_timestamps,
    )
    assert list(hours.values()) == [
        "2026-04-05T02",
        "2026-04-05T02",
        "2025-12-31T18",
        "1969-12-31T23",
    ]


def test_month_index_handles_year_boundary(spark):
    expected = {date(2025, 12, 31): "2026-01", date(2026, 1, 1): "2026-02", None: None}
    assert (
        evaluate(
            spark,
            lambda col: format_month_index(to_month_index(col) + 1),
            list(expected),
            "date",
        )
        == expected
    )
