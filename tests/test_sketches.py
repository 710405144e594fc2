"""Check that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from orderloom.plans import queries
from tests.support import connect_duckdb


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_root, odd_dir, empty_dir):
    return {"sample": f"{data_root}/sf0.1", "awkward": odd_dir, "empty": empty_dir}[
        request.param
    ]


def test_active_customers(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT ['month_category', 'month', 'category', 'all'][grouping(month, category) + 1], month, category,
               count(*), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM fact_orders JOIN dim_product USING (product_id))
        GROUP BY CUBE (month, category) HAVING count(*) > 0
    """)
    expected = {row[:3]: row[3:] for row in exact.fetchall()}
    actual = queries.approx_active_customers(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        order_count, customer_count = expected[row[:3]]
        assert (
            row["orders"] == order_count
            and abs(row["approx_customers"] - customer_count) <= 0.03 * customer_count
        )


def test_order_value_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT category, list(revenue::DOUBLE ORDER BY revenue)
        FROM fact_orders JOIN dim_product USING (product_id) WHERE status = 'completed' GROUP BY 1
    """)
    expected = dict(exact.fetchall())
    actual = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for category, order_count, *estimates in actual:
        values = expected[category]
        rank_tolerance = 0.001 * order_count + 1
        assert order_count == len(values)
        for fraction, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank - rank_tolerance
                <= fraction * order_count
                <= max_rank + rank_tolerance
            )


def test_hot_keys(spark, data_dir):
    actual = queries.approx_hot_keys(spark, data_dir).collect()
    for column in ("customer_id", "product_id"):
        counts = dict(
            connect_duckdb(data_dir)
            .sql(f"SELECT {column}, count(*) FROM order_events GROUP BY 1")
            .fetchall()
        )
        total, reported = sum(counts.values()), {
            row["key_value"]: row for row in actual if row["column_name"] == column
        }
        counts.pop(None, None)
        assert {
            key for key, count in counts.items() if count >= 0.01 * total
        } <= reported.keys()
        for key, row in reported.items():
            assert counts[key] >= 0.005 * total and row["total_rows"] == total
            assert abs(row["approx_rows"] - counts[key]) <= 0.001 * total
