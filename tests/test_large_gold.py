"""Test the gold layer when the customer dimension is too large to broadcast."""

import re

import pytest

from orderloom.medallion import gold
from orderloom.medallion.job import run_lake
from orderloom.plans.sales import sales_fact
from tests.support import line, get_query_plan, write_delivery


@pytest.mark.usefixtures("no_broadcast")
def test_fact_joins_materialised_customers_without_sorting_and_drops_event_time(
    spark, tmp_path, monkeypatch
):
    captured_facts = []

    def spy_sales_fact(star, *args):
        fact = sales_fact(star, *args)
        captured_facts.append((fact.columns, get_query_plan(fact)))
        return fact

    monkeypatch.setattr(gold, "sales_fact", spy_sales_fact)
    write_delivery(
        tmp_path / "bronze",
        [line(1), line(2, event_time="soon"), line(3, event_time=None), "{"],
    )
    counts, report = run_lake(spark, str(tmp_path))
    ((columns, plan),) = captured_facts
    assert (
        counts.clean,
        counts.malformed,
        report.gold_rows,
        report.unreadable_times,
    ) == (3, 1, 3, 1)
    assert "event_time" not in columns
    assert not re.search(r"SortMergeJoin \[customer_id|FileScan text", plan)
