from datetime import date
from decimal import Decimal

import pytest

from orderloom.plans import reports
from orderloom.quality.profiling import with_inferred_types
from tests.support import dimensions, fact, make_df, collect_sorted_rows, table


def test_daily_sales_subtracts_returns_and_averages_completed_orders(spark):
    orders = [
        fact(1, "2026-01-03", "1.00"),
        fact(2, "2026-01-03", "1.01"),
        fact(3, "2026-01-02", "50", "cancelled"),
        fact(4, "2026-01-01", "100"),
        fact(5, "2026-01-01", "30", "returned"),
        fact(6, "2026-01-01", "50", "cancelled"),
    ]
    assert reports.daily_sales(table(spark, "fact_orders", orders)).collect() == [
        (date(2026, 1, 1), 3, 70, 100, 1),
        (date(2026, 1, 2), 1, 0, None, 0),
        (date(2026, 1, 3), 2, Decimal("2.01"), Decimal("1.01"), 0),
    ]


@pytest.mark.parametrize(
    ("months", "growth"),
    [
        ({1: 100, 3: 150, 4: 0, 5: 10}, [None, 50, -100, None]),
        ({1: -100, 2: 50}, [None, -150]),
    ],
)
def test_monthly_growth_compares_to_previous_month_with_orders(spark, months, growth):
    orders = [
        fact(month, f"2026-0{month}-01", net_revenue)
        for month, net_revenue in months.items()
    ]
    report_df = reports.monthly_growth(table(spark, "fact_orders", orders))
    assert [row["mom_growth_pct"] for row in report_df.collect()] == growth


def test_customer_with_only_cancelled_orders_is_active(spark):
    orders = [
        fact(1, "2026-01-01", status="cancelled"),
        fact(2, "2026-01-01", customer="C2"),
        fact(3, "2026-01-01", customer="C9"),
    ]
    assert reports.customer_segments(
        table(spark, "fact_orders", orders), dimensions(spark)[0]
    ).collect() == [
        ("Household", "Lakes", 1, 10, 10),
        ("Trade", "Coast", 1, 0, 0),
    ]


def test_infers_types_of_string_columns_from_all_values(spark):
    rows = [(" 1 ", "1", "2026-01-01", "1"), ("", "2.5", None, "tbc")]
    typed_df = with_inferred_types(
        make_df(spark, "whole string, amount string, day string, mixed string", rows)
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
    ]
    assert collect_sorted_rows(typed_df) == [
        (None, 2.5, None, "tbc"),
        (1, 1.0, date(2026, 1, 1), "1"),
    ]
