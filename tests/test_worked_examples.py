"""Test query edge cases on small synthetic datasets against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from orderloom.medallion import queries as medallion
from orderloom.modelled import queries as modelled
from orderloom.plans import queries as plans
from orderloom.quality import queries as quality
from orderloom.warehouse import queries as warehouse
from tests.odd_tables import write_tables
from tests.support import event, fact, add_sequence_numbers, line, collect_sorted_rows

day = date.fromisoformat
DIMENSIONS = {
    "dim_customer": [
        ("C1", "Coast", "Trade"),
        ("C2", "Lakes", "Trade"),
        ("C3", "Vale", None),
    ],
    "dim_product": [("P1", "Tools", Decimal("1.00")), ("P2", None, None)],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_tables(tmp_path, DIMENSIONS | tables))
    )


def make_fact_rows(*order_specs):
    """Build fact rows from space-separated strings: a date, then optional revenue, status, customer and product."""
    return [fact(number, *spec.split()) for number, spec in enumerate(order_specs, 1)]


def test_rolling_revenue_uses_7_and_28_day_windows_and_resets_month_to_date(run):
    orders = make_fact_rows(
        "2026-01-30 100",
        "2026-02-05 30 returned",
        "2026-02-27 1",
        "2026-03-09 5 completed C1 P9",
    )
    revenue_by_date = {
        row[1].isoformat(): row[2:]
        for row in run(plans.rolling_revenue, fact_orders=orders)
    }
    assert len(revenue_by_date) == 29
    assert [
        revenue_by_date[f"2026-{month_day}"]
        for month_day in ("01-31", "02-01", "02-05", "02-06", "02-26", "02-27")
    ] == [
        (0, 100, 100, 100),
        (0, 100, 100, 0),
        (-30, 70, 70, -30),
        (0, -30, 70, -30),
        (0, 0, 70, -30),
        (1, 1, -29, -29),
    ]


def test_volume_alerts_start_on_day_57_and_fire_above_double_or_below_half_baseline(
    run,
):
    daily_counts = [4] * 56 + [8, 9, 2, 1]
    order_dates = [
        str(date(2026, 1, 1) + timedelta(days=offset))
        for offset, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    actual = [
        row[1:]
        for row in run(
            plans.daily_volume_alerts, fact_orders=make_fact_rows(*order_dates)
        )
    ]
    assert actual[55:] == [
        (4, None, None),
        (8, 4, None),
        (9, 4, "spike"),
        (2, 4, None),
        (1, 4, "drop"),
    ]


def test_cube_distinguishes_subtotals_from_null_dimension_values(run):
    orders = make_fact_rows("2026-01-01 10", "2026-02-01 4 returned C1 P2")
    actual = [
        row
        for row in run(plans.dashboard_cube, fact_orders=orders)
        if row[0] in (0, 5, 7)
    ]
    assert actual == [
        (0, "2026-01", "Tools", "Trade", 1, 1, 10, 10),
        (0, "2026-02", None, "Trade", 1, 1, 4, -4),
        (5, None, None, None, 1, 1, 4, -4),
        (5, None, "Tools", None, 1, 1, 10, 10),
        (7, None, None, None, 2, 1, 14, 6),
    ]


def test_revenue_bridge_subtracts_returns_twice_from_gross(run):
    orders = make_fact_rows(
        "2026-01-01 10",
        "2026-01-31 3 returned",
        "2026-01-09 2 Completed",
        "2026-02-01 1 cancelled",
    )
    actual = run(plans.net_to_gross_bridge, fact_orders=orders)
    assert actual == [("2026-01", 15, 10, 3, 2, 7), ("2026-02", 1, 0, 0, 1, 0)]


BUYER_ORDERS = make_fact_rows(
    *[f"2025-12-{number}1 10 completed C{number}" for number in (1, 2, 3)],
    "2026-01-05 10 returned C2",
    "2026-02-01 5 completed C1",
    "2026-02-02 1 completed C1",
    "2026-02-02 1 completed C2",
    "2026-03-01 2 completed C1",
)


def test_cohorts_include_months_without_buyers(run):
    assert run(plans.cohort_retention, fact_orders=BUYER_ORDERS) == [
        ("2025-12", 0, 3, 3, 30, 100),
        ("2025-12", 1, 3, 0, 0, 0),
        ("2025-12", 2, 3, 2, 7, 66.67),
        ("2025-12", 3, 3, 1, 2, 33.33),
    ]


def test_customers_churn_in_inactive_month_and_reactivate_on_next_purchase(run):
    assert run(plans.customer_movement, fact_orders=BUYER_ORDERS) == [
        ("2025-12", 3, 3, 0, 0, 0),
        ("2026-01", 0, 0, 0, 0, 3),
        ("2026-02", 2, 0, 0, 2, 0),
        ("2026-03", 1, 0, 1, 0, 1),
    ]


def test_purchase_gaps_use_distinct_dates_and_lower_median(run):
    single_purchases = (
        "2026-01-01 1 completed C2",
        "2026-01-01 1 completed C3",
        "2026-01-01 1 completed C9",
    )
    orders = make_fact_rows(
        "2026-01-01", "2026-01-01", "2026-01-02", "2026-01-12", *single_purchases
    )
    actual = run(plans.repeat_purchase_gaps, fact_orders=orders)
    assert actual == [(None, 1, 0, 0, None, None), ("Trade", 2, 1, 2, 5.5, 1)]


def test_equal_values_get_equal_rfm_scores(run):
    other_customer_orders = "2026-01-08 10 completed C2", "2026-01-03 11 completed C3"
    orders = make_fact_rows(
        "2026-01-01 5", "2026-01-08 5", "2026-01-10 1 returned", *other_customer_orders
    )
    assert run(plans.customer_rfm, fact_orders=orders) == [
        ("C1", 2, 2, 10, 2, 4, 1),
        ("C2", 2, 1, 10, 2, 1, 1),
        ("C3", 7, 1, 11, 1, 1, 4),
    ]


def test_abc_class_boundaries_are_exactly_80_and_95_percent(run):
    revenue_by_customer = {"big": 80, "next": 10, "a": 5, "Z": 5, "nothing": 0}
    orders = make_fact_rows(
        *[
            f"2026-01-01 {revenue} completed {customer_id}"
            for customer_id, revenue in revenue_by_customer.items()
        ]
    )
    assert run(plans.customer_revenue_concentration, fact_orders=orders) == [
        ("Z", 5, 3, 0.95, "B"),
        ("a", 5, 4, 1.0, "C"),
        ("big", 80, 1, 0.8, "A"),
        ("next", 10, 2, 0.9, "B"),
    ]


def test_top_products_breaks_ties_by_id_and_limits_to_five(run):
    products = [(f"P{number}", None, None) for number in range(1, 7)]
    orders = make_fact_rows(
        "2026-01-01 9 returned C1 P1",
        "2026-01-01 0 completed C1 P2",
        "2026-02-01 9 returned C1 P1",
    )
    orders += [
        fact(10 + number, "2026-01-02", product=f"P{number}") for number in range(3, 7)
    ]
    actual = run(plans.top_products, fact_orders=orders, dim_product=products)
    assert [(row[2], row[3], row[5]) for row in actual] == [
        *[(1, "P3", 10), (2, "P4", 10), (3, "P5", 10), (4, "P6", 10), (5, "P2", 0)],
        (1, "P1", -9),
    ]


def test_exactly_five_times_median_price_is_not_an_outlier(run):
    boundary_orders = [
        f"2026-01-01 {price}"
        for price in ("1.99", "2.00", "10.00", "20.00", "50.00", "50.01")
    ]
    small_sample_orders = [
        f"2026-01-01 {price} completed C1 P2" for price in (1, 1, 1, 900)
    ]
    actual = run(
        plans.unit_price_outliers,
        fact_orders=make_fact_rows(*boundary_orders, *small_sample_orders),
    )
    assert actual == [("O1", "P1", 1.99, 10, "low"), ("O6", "P1", 50.01, 10, "high")]


CUSTOMER_FEED = [
    (1, day("2026-01-10"), "C1", "Coast", "Overruled"),
    (2, day("2026-01-10"), "C1", "Coast", "Trade"),
    (3, day("2026-01-15"), "C1", "Coast", "Trade"),
    (4, day("2026-01-20"), "C1", "Coast", None),
    (5, day("2026-01-25"), "C1", "Coast", "Trade"),
    (6, day("2026-01-25"), None, "Coast", "Trade"),
]
PRODUCT_FEED = [
    (1, day("2026-01-10"), "P1", "Tools", " 1.005 "),
    (2, day("2026-01-20"), "P1", "Tools", "tbc"),
]


def test_reverting_to_earlier_values_creates_new_scd2_version(run):
    assert run(plans.customer_history, customer_feed=CUSTOMER_FEED) == [
        ("C1", 1, "Coast", "Trade", day("2026-01-10"), day("2026-01-20"), False),
        ("C1", 2, "Coast", None, day("2026-01-20"), day("2026-01-25"), False),
        ("C1", 3, "Coast", "Trade", day("2026-01-25"), None, True),
    ]


def test_segment_applies_from_effective_date_and_null_is_not_forward_filled(run):
    orders = make_fact_rows(
        "2026-01-09 1", "2026-01-10 2", "2026-01-20 4", "2026-01-25 8 returned"
    )
    actual = run(
        plans.segment_sales_as_of, fact_orders=orders, customer_feed=CUSTOMER_FEED
    )
    assert actual == [("2026-01", None, 2, 1, 5), ("2026-01", "Trade", 2, 1, -6)]


def test_unparseable_cost_is_not_forward_filled(run):
    orders = [
        *make_fact_rows("2026-01-09", "2026-01-20", "2026-01-11 10 returned"),
        fact(4, "2026-01-10", quantity=2),
    ]
    actual = run(
        plans.profit_at_historical_cost, fact_orders=orders, product_feed=PRODUCT_FEED
    )
    assert actual == [
        ("2026-01", None, 1, 1, None, None, None),
        ("2026-01", "Tools", 2, 1, 10, 2.02, 7.98),
    ]


def test_duplicate_keys_distinguishes_exact_duplicates_from_variants(run):
    export_rows = [
        {"order_id": ""},
        {"order_id": ""},
        {"order_id": None},
        {"order_id": None},
        {"order_id": "X"},
    ]
    assert run(
        quality.duplicate_keys,
        order_export=export_rows,
        customer_feed=CUSTOMER_FEED,
        product_feed=PRODUCT_FEED,
    ) == [
        ("customer_feed", "C1", 5, 3),
        ("order_export", "", 2, 1),
        ("product_feed", "P1", 2, 2),
    ]


def test_column_profile_breaks_ties_and_measures_length_by_code_point(run):
    events = add_sequence_numbers(
        {"status": status} for status in ("📦📦", "～", "📦📦", "～", "", None)
    )
    stats_by_column = {
        row[0]: row[1:]
        for row in run(quality.event_column_profile, order_events=events)
    }
    assert (stats_by_column["status"], stats_by_column["order_id"]) == (
        (1, 1, 3, "～", 2, 2),
        (6, 0, 0, None, None, None),
    )


def test_schema_drift_uses_last_value_of_duplicate_key_and_ignores_nested_fields(run):
    lines = [(1, '{"a": 1, "a": "1", "b": {"c": 1}}'), (2, '{"a": "x", "b": null}')]
    lines += [(2, '{"a": -1e3}'), (2, '{"z": NaN}')]
    assert run(
        quality.json_schema_drift,
        event_lines=[(seq, *row) for seq, row in enumerate(lines)],
    ) == [
        (1, "a", "string", 1, True),
        (1, "b", "object", 1, True),
        (2, "a", "number", 1, True),
        (2, "a", "string", 1, False),
        (2, "b", "null", 1, True),
    ]


def test_redelivery_conflicts_only_when_content_differs(run):
    duplicate_events = [
        event(1, revenue=float("nan")),
        event(1, revenue=float("nan"), ingested_at=None),
    ]
    events = add_sequence_numbers(
        [*duplicate_events, event(2), event(2), event(2, customer_id=None, quantity=3)]
    )
    assert run(quality.conflicting_redeliveries, order_events=events) == [
        ("E2", 3, 2, 3, "customer_id,quantity")
    ]


def test_lost_corrections_reports_first_valid_event(run):
    events = [
        event(1, quantity=0),
        event(1, revenue=1.005),
        event(1),
        event(2),
        event(2, quantity=0),
    ]
    events += [event(3, event_id=None, revenue=1e16), event(3, event_id=None)]
    actual = run(quality.lost_corrections, order_events=add_sequence_numbers(events))
    assert actual == [("O1", 1, 2, 1.01, True), ("O3", 6, 7, 50, False)]


def test_validators_disagree_on_status_and_keys(run):
    events = [event(1), event(1, order_id="O2"), event(3, order_id="O1")]
    events += [event(4, status="lost"), event(5, order_id="")]
    assert run(
        quality.validator_disagreement, order_events=add_sequence_numbers(events)
    ) == [
        ("accepted", "accepted", 1),
        ("accepted", "duplicate", 1),
        ("accepted", "rejected", 1),
        ("duplicate", "accepted", 1),
        ("rejected", "accepted", 1),
    ]


def test_event_links_are_transitive_and_never_match_event_id_to_order_id(run):
    id_pairs = [
        ("a", "x"),
        ("b", "x"),
        ("b", "y"),
        ("c", "y"),
        ("x", "a"),
        ("x", "a"),
        ("c", ""),
    ]
    events = add_sequence_numbers(
        {"event_id": event_id, "order_id": order_id} for event_id, order_id in id_pairs
    )
    assert run(quality.linked_event_groups, order_events=events) == [(1, 4, 3, 2, "x")]


def test_ingestion_delay_of_exactly_two_hours_is_not_late(run):
    ingestion_times = (
        "04-01T09:59:59.9Z",
        "04-01T14:00:00+02:00",
        "04-01T12:00:01",
        "04-02T10:00:00Z",
        "04-02T10:00:01Z",
        "",
    )
    events = add_sequence_numbers(
        event(number, ingested_at=f"2026-{time}")
        for number, time in enumerate(ingestion_times)
    )
    actual = run(quality.late_arrival_profile, order_events=events)
    assert actual == [(day("2026-04-01"), 5, 1, 3, 1, 7201, 86401, 86401)]


def test_key_conflicts_exclude_replayed_and_invalid_events(run):
    events = [
        event(1),
        event(3, order_id="O2"),
        event(4),
        event(5, order_id="O4"),
        event(6, order_id="O1", quantity=0),
    ]
    actual = run(
        warehouse.order_key_conflicts,
        order_events=add_sequence_numbers(events),
        fact_orders=make_fact_rows(*["2026-01-01"] * 2),
    )
    assert actual == [("O2", 1, True, "E3", "E3"), ("O4", 2, False, "E4", "E5")]


def test_rejection_rate_denominator_includes_duplicates(run):
    lines = [
        (1, 1, line(1)),
        (2, 1, "{"),
        (3, 1, line(1)),
        (4, 2, line(2, customer_id="C2")),
    ]
    feeds = {"customer_feed": CUSTOMER_FEED, "product_feed": PRODUCT_FEED}
    actual = run(warehouse.warehouse_rejection_rates, event_lines=lines, **feeds)
    assert actual == [
        (1, "malformed json", 1, 2, 3, 33.33),
        (2, "unknown customer", 1, 4, 1, 100),
    ]


def test_bronze_preview_preserves_null_first_id(run):
    events = [{"seq": 5, "event_id": "E5"}, {"seq": -2, "event_id": None}]
    assert run(
        medallion.bronze_preview, order_events=events, product_feed=PRODUCT_FEED
    ) == [
        ("customer_feed", 0, None, None),
        ("order_events", 2, -2, None),
        ("product_feed", 2, 1, "P1"),
    ]


EXPORT = [
    {"customer_id": "C1", "product_id": "P1", "revenue": "1.00", "quantity": "1"},
    {"customer_id": "C2", "product_id": "P1", "revenue": " 1.01 ", "quantity": "1"},
    {"customer_id": "C2", "product_id": "P1", "revenue": "n/a", "quantity": "3"},
    {"customer_id": None, "product_id": "P9", "revenue": "0", "quantity": "2.0"},
]


def test_margin_excludes_rows_with_null_profit(run):
    actual = run(modelled.mart_category_performance, order_export=EXPORT)
    assert actual == [
        (None, 1, None, 0, None, None, None),
        ("Tools", 3, 5, 2.01, 5, 0.01, 0.5),
    ]


def test_segment_averages_round_half_up_and_are_null_without_customers(run):
    actual = run(modelled.mart_customer_segments, order_export=EXPORT)
    assert actual == [
        (None, 0, 1, None, 0, None, 0, None),
        ("Trade", 2, 3, 5, 2.01, 0.01, 1.01, 1.01),
    ]
