import csv
import gzip
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom.functions import json_values
from orderloom.sources.csv_files import (
    MissingColumnsError,
    read_csv,
    read_csv_in_order,
    write_csv,
)
from orderloom.sources.events import (
    parse_events_with_coercion,
    parse_events_with_schema,
)
from orderloom.sources.files import MissingDatasetError
from orderloom.sources.landing import land_batches, land_lines
from orderloom.sources.text_files import (
    with_file_order_seq,
    with_row_numbers,
    scan_lines,
)
from tests.support import make_df, line, collect_sorted_rows, table


def make_lines_df(spark, lines):
    return make_df(spark, "seq bigint, line string", enumerate(lines, 1))


def test_line_numbers_are_preserved_across_files_and_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "700")
    configure("spark.sql.files.openCostInBytes", "0")
    lines = ["" if number % 7 == 0 else f"línea\r{number}" for number in range(900)]
    (tmp_path / "b").mkdir()
    (tmp_path / "a.txt").write_bytes(
        "".join(f"{text}\r\n" for text in lines[:20]).encode()
    )
    (tmp_path / "b" / "a.txt").write_bytes("\n".join(lines[20:880]).encode())
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress("\n".join(lines[880:]).encode()))
    lines_df = scan_lines(spark, str(tmp_path))
    assert lines_df.select("file", "split_start").distinct().count() > 10
    assert collect_sorted_rows(with_row_numbers(lines_df)) == list(enumerate(lines, 1))
    assert [
        row["line"] for row in with_file_order_seq(lines_df).orderBy("seq").collect()
    ] == lines


def test_multi_file_scan_orders_by_file_index_without_changing_spark_conf(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    for number in range(40):
        (tmp_path / f"día {number:02d}%.txt").write_text(f"{number}a\n{number}b\n")
    lines = [f"{number}{suffix}" for number in range(40) for suffix in "ab"]
    lines_df = scan_lines(spark, str(tmp_path))
    assert collect_sorted_rows(with_row_numbers(lines_df)) == list(enumerate(lines, 1))
    assert collect_sorted_rows(with_file_order_seq(lines_df), "seq.file", "line") == [
        (int(text[:-1]), text) for text in lines
    ]
    assert spark.conf.getAll == original_conf


def test_landing_writes_lines_in_seq_order(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(seq * 37 % 101, (2, 10)[seq % 2], f"line {seq}") for seq in range(101)]
    land_lines(table(spark, "event_lines", rows), f"{tmp_path}/all")
    batches = land_batches(table(spark, "event_lines", rows), f"{tmp_path}/batches")

    def read_lines(path):
        return [
            text
            for _, text in collect_sorted_rows(
                with_row_numbers(scan_lines(spark, path))
            )
        ]

    assert read_lines(f"{tmp_path}/all") == [text for _, _, text in sorted(rows)]
    assert list(batches) == [2, 10]
    assert read_lines(batches[10]) == [
        text for _, batch_no, text in sorted(rows) if batch_no == 10
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trips_edge_case_values(spark, tmp_path, line_end):
    values = ["a\nb", "a\r\nb", "a\rb", "a\r", "", None, " x "]
    values += ['"', 'say "hi", twice', "end\\", '\\"', "#1", "\t", "007", "Río 📦"]
    rows = [(value, f"{number:02d}", value) for number, value in enumerate(values)]
    write_csv(
        make_df(spark, "first string, id string, last string", rows),
        f"{tmp_path}/rows",
        line_end,
    )
    actual_df = read_csv(spark, f"{tmp_path}/rows", ["id", "last", "first"])
    assert collect_sorted_rows(actual_df) == [
        (number, value, value) for value, number, _ in rows
    ]


def test_csv_read_selects_columns_by_name_and_preserves_row_order(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(
        b"\xef\xbb\xbfvalue,extra,key\r\nlate,1,b\r\nlater,2,a\r\n"
    )
    actual_df = (
        read_csv_in_order(spark, f"{tmp_path}/rows.csv", ["key", "value"])
        .orderBy("seq")
        .drop("seq")
    )
    assert actual_df.collect() == [("b", "late"), ("a", "later")]


@pytest.fixture(params=["whole", "split"])
def any_split_size(request, configure):
    if request.param == "split":
        configure("spark.sql.files.maxPartitionBytes", "400")
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize("label", ['one "line", quoted', "two\nlines"])
def test_large_csv_file_is_read_in_multiple_partitions(
    spark, configure, no_broadcast, tmp_path, label
):
    configure("spark.sql.files.maxPartitionBytes", "500")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(str(number), (label, "", None)[number % 3]) for number in range(300)]
    write_csv(
        make_df(spark, "key string, label string", rows).coalesce(1),
        f"{tmp_path}/rows",
        "\r\n",
    )
    actual = read_csv_in_order(spark, f"{tmp_path}/rows", ["key", "label"]).withColumn(
        "task", F.spark_partition_id()
    )
    actual = collect_sorted_rows(actual, "seq", "task", "key", "label")
    assert [row[2:] for row in actual] == rows
    assert len({row[1] for row in actual}) > 1


def test_csv_parsing_is_consistent_across_split_sizes(spark, any_split_size, tmp_path):
    simple_rows = [(f"C{number}", "Coast", "Trade") for number in range(100)]
    crlf_rows, lf_rows = (
        "".join(f"{','.join(row)}{end}" for row in simple_rows)
        for end in ("\r\n", "\n")
    )
    (tmp_path / "a.csv").write_bytes(f"id,region,segment\r\n{lf_rows}".encode())
    (tmp_path / "b.csv").write_bytes(f"id,region,segment\n{crlf_rows}   \n".encode())
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == sorted(
        simple_rows * 2
    )

    (tmp_path / "c.csv").write_bytes(
        '\nid,region,segment\n27" a,"x\ny",5" b\nid,region,segment\n\uffff,,""'.encode()
    )
    edge_case_rows = [
        ('27" a', "x\ny", '5" b'),
        ("id", "region", "segment"),
        ("\uffff", None, ""),
    ]
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == sorted(
        simple_rows * 2 + edge_case_rows
    )


def test_csv_records_can_span_multiple_splits(spark, any_split_size, tmp_path):
    rng, buffer = random.Random(1), io.StringIO()
    values = [
        "".join(rng.choices('""\n\n,\r x', k=rng.choice((1, 2, 3, 9))))
        for _ in range(400)
    ]
    rows = [
        *zip(values[::2], values[1::2]),
        ("plain,line\n" * 150, "\n"),
        ("last", "row"),
    ]
    csv.writer(buffer).writerows([("a", "b"), *rows])
    (tmp_path / "rows.csv").write_bytes(buffer.getvalue().encode())
    assert [
        row[1:]
        for row in collect_sorted_rows(
            read_csv_in_order(spark, str(tmp_path), ["a", "b"]), "seq", "a", "b"
        )
    ] == rows


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        ("1\n", "the 2 fields"),
        ("1,2,3\n", "the 2 fields"),
        ('1,"open\n', "never closed"),
    ],
)
def test_csv_read_raises_on_malformed_record(
    spark, any_split_size, tmp_path, damage, message
):
    (tmp_path / "rows.csv").write_text("a,b\n" + "1,2\n" * 150 + damage + "3,4\n" * 150)
    with pytest.raises(PySparkException, match=message):
        read_csv(spark, str(tmp_path), ["a"]).count()


def test_csv_read_raises_descriptive_errors(spark, tmp_path):
    with pytest.raises(MissingDatasetError, match="nowhere"):
        read_csv(spark, f"{tmp_path}/nowhere")
    (tmp_path / "a.csv").write_text("key,value\na,1\n")
    with pytest.raises(MissingColumnsError, match="region"):
        read_csv(spark, str(tmp_path), ["key", "region"])
    (tmp_path / "b.csv").write_text("value,key\n2,b\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path), ["key", "value"]).collect()


def test_event_line_must_be_a_single_valid_json_object(spark):
    # The malformed lines are synthetic test data.
    malformed = [
        line(1)[:-1],
        line(1) + " x",
        line(1) * 2,
        f"{line(1)},{line(1)}",
        line(1) + "]",
        f"[{line(1)}]",
    ]
    malformed += [
        "null",
        "42",
        '"text"',
        "{'event_id': 'E1'}",
        '{"event_id": "E1",}',
        '{"event_id": "E1", "x": NaN}',
    ]
    malformed += [
        f'{line(1)},{{"{name}":""}}] junk'
        for name in ("__end_of_line__", json_values._END_SENTINEL)
    ]
    malformed += [
        "{1: 2}",
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": -}',
        '{"a": 1e}',
        '{"a": "b 12}',
    ]
    actual = collect_sorted_rows(
        parse_events_with_schema(
            make_lines_df(spark, ["", " \t", f" {line(1)}\t", "{}", *malformed])
        ),
        "seq",
        "malformed",
        "event_id",
    )
    assert actual == [
        (3, False, "E1"),
        (4, False, None),
        *[(seq, True, None) for seq in range(5, 5 + len(malformed))],
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    lines = [
        line(1, event_id=7, revenue="12.5", quantity=2.0),
        line(2, revenue=3, quantity=2.7, promo={"event_id": "inner"}),
        line(3, revenue=True, quantity=2**63),
        '{"event_id": "first", "EVENT_ID": "other", "event_id": "last \\u00e9"}',
    ]
    actual = collect_sorted_rows(
        parse_events_with_schema(make_lines_df(spark, lines)),
        "seq",
        "event_id",
        "revenue",
        "quantity",
    )
    assert actual == [
        (1, None, None, 2),
        (2, "E2", 3.0, None),
        (3, "E3", None, None),
        (4, "last é", None, None),
    ]


def test_loosely_typed_fields_are_coerced(spark):
    lines = [
        line(1, revenue=" 12.5 ", quantity=2.7, status=7),
        line(2, revenue="NaN", quantity="2.7", order_id=2, status=[True]),
    ]
    actual = collect_sorted_rows(
        parse_events_with_coercion(make_lines_df(spark, lines)),
        "seq",
        "order_id",
        "status",
        "revenue",
        "quantity",
    )
    assert actual == [(1, "O1", "7", 12.5, 2), (2, None, "[true]", None, None)]


def test_coercion_preserves_raw_json_of_non_string_values(spark):
    values = [
        '{"a":1,"a":2}',
        '{"x":{"b":1,"b":2},"status":"inner"}',
        "1e400",
        "2.0",
        "1e2",
        "-0",
        '["$1\\"",null,3]',
    ]
    lines = [
        f'{{"order_id": "O1", "status": {value}, "event_id": "12$"}}'
        for value in values
    ]
    actual = collect_sorted_rows(
        parse_events_with_coercion(make_lines_df(spark, lines)),
        "seq",
        "status",
        "event_id",
    )
    assert actual == [(seq, value, "12$") for seq, value in enumerate(values, 1)]


def test_quantity_must_be_a_64_bit_integer_in_any_notation(spark):
    cases = {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808e0": None,
        "-9223372036854775808.0": -(2**63),
    }
    cases |= {"25e-1": None, "2.5E1": 25, "1e400": None, "1.0000000000000000001": None}
    actual = collect_sorted_rows(
        parse_events_with_schema(
            make_lines_df(spark, [f'{{"quantity": {text}}}' for text in cases])
        ),
        "seq",
        "quantity",
    )
    assert actual == list(enumerate(cases.values(), 1))


def test_strict_mode_reports_malformed_line_number(spark):
    assert (
        parse_events_with_schema(
            make_lines_df(spark, [line(1), ""]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="malformed JSON at line 3"):
        parse_events_with_schema(
            make_lines_df(spark, [line(1), "", "{"]), strict=True
        ).select(F.lit(1)).collect()
