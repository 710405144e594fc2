"""Check that lake files are compressed and that standard non-Spark readers return the same rows."""

import gzip
import json

import duckdb
import pyarrow.parquet as pq

from orderloom.medallion import gold, queries, silver
from orderloom.medallion.export import export_lake
from orderloom.medallion.lake import Lake
from orderloom.sources import landing
from orderloom.sources.text_files import with_file_order_seq, scan_lines
from tests.support import (
    dimensions,
    connect_duckdb,
    event,
    add_sequence_numbers,
    collect_sorted_rows,
    table,
)


def test_bronze_events_are_written_as_row_limited_gzip_files_in_arrival_order(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setitem(landing._GZIP_WRITE_OPTIONS, "maxRecordsPerFile", 5)
    monkeypatch.setattr(queries, "new_folder", lambda _: str(tmp_path))
    lake = queries.create_lake_with_bronze(spark, odd_dir)
    part_files = sorted((tmp_path / "bronze" / "events.jsonl").glob("part-*"))
    lines_per_file = [
        gzip.decompress(path.read_bytes()).splitlines() for path in part_files
    ]
    lines = [text.decode() for file_lines in lines_per_file for text in file_lines]
    expected = (
        connect_duckdb(odd_dir)
        .sql("SELECT event_id FROM order_events ORDER BY seq")
        .fetchall()
    )
    assert max(map(len, lines_per_file)) == 5
    assert [(json.loads(text).get("event_id"),) for text in lines] == expected
    assert [
        row.line
        for row in with_file_order_seq(scan_lines(spark, lake.bronze.events))
        .orderBy("seq")
        .collect()
    ] == lines


def test_published_and_exported_ids_use_delta_encoding_and_snappy(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    events = table(
        spark,
        "order_events",
        add_sequence_numbers([event(number) for number in range(50)]),
    )
    silver.publish_silver(lake.silver, events, *dimensions(spark))
    gold.publish_gold(lake, *dimensions(spark))
    export_lake(lake, f"{tmp_path}/out")
    for layer, name in {"silver": silver.CLEAN_ORDERS, "gold": gold.FACT}.items():
        expected = collect_sorted_rows(getattr(lake, layer).read(name))
        for table_dir in (
            tmp_path / layer / name,
            tmp_path / "out" / layer / f"{name}.parquet",
        ):
            files = [
                str(file)
                for file in table_dir.rglob("part-*")
                if pq.read_metadata(file).num_rows
            ]
            id_metadata = pq.read_metadata(files[0]).row_group(0).column(0)
            assert (
                id_metadata.compression == "SNAPPY"
                and "DELTA_BYTE_ARRAY" in id_metadata.encodings
            )
            assert (
                sorted(tuple(row.values()) for row in pq.read_table(files).to_pylist())
                == expected
            )
            assert sorted(duckdb.read_parquet(files).fetchall()) == expected
