import json

import pytest
from pyspark.sql import functions as F

from orderloom.cli import main
from orderloom.sources.synthetic import ShopDataGenerator
from tests.support import line, collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(name, **options):
        exit_code = main(
            [
                name,
                *[
                    f"--{option.replace('_', '-')}={value}"
                    for option, value in options.items()
                ],
            ]
        )
        return exit_code, json.loads(capsys.readouterr().out or "null")

    return run_command


def test_generated_files_pass_through_all_three_pipelines(run, tmp_path):
    bronze = tmp_path / "lake" / "bronze"
    warehouse = tmp_path / "warehouse"
    output = tmp_path / "output"
    (tmp_path / "05_statuses.sql").write_text(
        "SELECT DISTINCT status FROM fact_orders ORDER BY status;\n"
    )
    assert run("generate", input=bronze)[0] == 0
    assert run("generate", input=bronze)[0] == 2

    exit_code, summary = run(
        "all", input=bronze, warehouse=warehouse, output=output, sql_reports=tmp_path
    )
    assert exit_code == 0
    assert [
        summary[name] for name in ("received", "inserted", "duplicates", "rejected")
    ] == [12_013, 11_975, 13, 25]
    assert [
        len(path.read_text().splitlines()) - 1 for path in sorted(output.glob("*.csv"))
    ] == [150, 4, 15, 5, 3]
    assert (
        list(json.loads((output / "quality_report.json").read_text()).values())
        == [True] * 5
    )

    exit_code, lake_summary = run("lake", root=tmp_path / "lake")
    assert (exit_code, list(lake_summary["silver"].values())) == (
        0,
        [12_013, 11_975, 25, 13, 0],
    )
    assert (
        len(
            run("export", root=tmp_path / "lake", target=tmp_path / "shared")[1][
                "exported"
            ]
        )
        == 5
    )
    assert (
        run("seed", seeds=bronze, store=tmp_path / "seeds")[1]["products"]["unit_cost"]
        == "double"
    )

    exit_code, build_summary = run(
        "build", warehouse=warehouse, models=tmp_path / "models"
    )
    assert (exit_code, len(build_summary["built"]), len(build_summary["tests"])) == (
        0,
        7,
        16,
    )
    assert len(run("tables", store=warehouse)[1]["tables"]) == 6


def test_streamed_files_can_be_compacted(run, tmp_path):
    paths = {"input": tmp_path / "input", "warehouse": tmp_path / "warehouse"}
    run("generate", input=paths["input"], rows=1_000)
    assert run("stream", **paths)[1]["fact_orders"] == 997

    (paths["input"] / "events.jsonl" / "more.jsonl").write_text(
        line(1, customer_id="C0001", product_id="P001")
    )
    expected = {
        "logged_runs": 2,
        "archived_events": 1_001,
        "fact_orders": 998,
        "failed_batches": [],
    }
    assert run("stream", **paths) == (0, expected)
    assert (
        len(
            run("compact", store=paths["warehouse"], table="fact_orders")[1][
                "fact_orders"
            ]
        )
        == 1
    )
    assert run("stream", **paths) == (0, expected)


def test_failures_return_nonzero_exit_code(run, tmp_path):
    exit_code, checks = run("check", warehouse=tmp_path / "empty", output=tmp_path)
    assert (exit_code, checks["has_rows"]) == (1, False)
    assert run("lake", root=tmp_path / "nowhere") == (2, None)
    assert run("stream", input=tmp_path / "nowhere", warehouse=tmp_path / "empty") == (
        2,
        None,
    )


def test_generated_orders_have_expected_distribution_regardless_of_partitioning(
    spark, configure
):
    generator = ShopDataGenerator(orders=5_000)
    events = generator.sound_events(spark)
    markup = F.col("revenue") / F.col("unit_cost")
    min_markup, max_markup, completion_rate, min_event_time = (
        events.join(generator.product_rows(spark), "product_id")
        .agg(
            F.min(markup),
            F.max(markup),
            F.avg((F.col("status") == "completed").cast("int")),
            F.min("event_time"),
        )
        .first()
    )
    assert (
        1.29 < min_markup < 1.35
        and 8.2 < max_markup < 8.41
        and completion_rate == pytest.approx(0.87, abs=0.02)
    )
    assert min_event_time == "2026-01-01T00:00:00+00:00"

    baseline = collect_sorted_rows(events)
    configure("spark.sql.leafNodeDefaultParallelism", "3")
    assert (
        collect_sorted_rows(generator.sound_events(spark))
        == baseline
        != collect_sorted_rows(
            ShopDataGenerator(orders=5_000, seed=1).sound_events(spark)
        )
    )
