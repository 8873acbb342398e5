"""Tests for reading inputs and writing tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clickweave.sources import files, tables
from clickweave.sources.category_file import read_category_file, write_category_file
from clickweave.sources.inputs import read_input
from clickweave.sources.keyed_table import KeyedTable
from clickweave.sources.schemas import WEB_EVENTS, SchemaError
from clickweave.sources.scratch import scratch_folder, scratch_scope
from clickweave.sources.tables import small_table
from tests.building import day, event, make_input_df
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize(
    "change, message",
    [
        (lambda rows: rows.drop("user_id"), "web_events.user_id is missing"),
        (
            lambda rows: rows.withColumn("event_id", lit("1")),
            "web_events.event_id is string, not bigint",
        ),
        (
            lambda rows: rows.withColumn("geo", col("geo").dropFields("city")),
            "web_events.geo.city is missing",
        ),
    ],
)
def test_read_input_rejects_schema_mismatch(spark, tmp_path, change, message):
    change(make_input_df(spark, "web_events", [event()])).write.parquet(
        f"{tmp_path}/web_events.parquet"
    )
    with pytest.raises(SchemaError, match=message):
        read_input(spark, str(tmp_path), "web_events")


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SchemaError, match="ad_report is missing"):
        read_input(spark, str(tmp_path), "ad_report")


def test_read_input_ignores_extra_columns(spark, tmp_path):
    extra_columns = {"note": lit(1), "geo": col("geo").withField("street", lit("x"))}
    make_input_df(spark, "web_events", [event()]).withColumns(
        extra_columns
    ).write.parquet(f"{tmp_path}/web_events.parquet")
    assert read_input(spark, str(tmp_path), "web_events").schema == WEB_EVENTS


def test_category_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        "",
        " padded ",
        'a,"b"',
        '""',
        "line\nbreak",
        "line\r\nbreak",
        "\r",
        "back\\",
    ]
    values += ["#hash", "null", "ü\U0001f600"]
    rows = [(value, category) for value in values for category in (value, None)] + [
        ("source", "source_category")
    ]
    write_category_file(
        small_table(spark, rows, "source string, source_category string"),
        f"{tmp_path}/list",
    )
    assert_rows_equal(read_category_file(spark, f"{tmp_path}/list"), rows)


@pytest.mark.parametrize(
    "header",
    ["source_category,source", "source", "Source,source_category", "google,search"],
)
def test_rejects_category_file_with_invalid_header(spark, tmp_path, header):
    (tmp_path / "list.csv").write_text(f"{header}\nbing,search\n")
    with pytest.raises(SchemaError):
        read_category_file(spark, f"{tmp_path}/list.csv")


def test_partition_overwrite_preserves_other_days_and_clears_target_days_without_rows(
    spark, tmp_path
):
    path = f"{tmp_path}/table"
    schema = "day date, value string"
    tables.write_table(
        small_table(spark, [(day(offset), "old") for offset in range(3)], schema),
        path,
        ["day"],
    )
    old_files = sorted(Path(path, f"day={day(0)}").iterdir())

    updates_df = small_table(
        spark, [(day(0), "ignored"), (day(2), "new"), (day(3), "new")], schema
    )
    tables.overwrite_day_partitions(updates_df, path, ["day"], [day(1), day(2), day(3)])

    assert_rows_equal(
        tables.read_table(spark, path),
        [(day(0), "old"), (day(2), "new"), (day(3), "new")],
    )
    assert sorted(Path(path, f"day={day(0)}").iterdir()) == old_files


def test_failed_partition_overwrite_preserves_existing_data(spark, tmp_path):
    path = f"{tmp_path}/table"
    df = spark.range(4).select(lit(day(0)).alias("day"), "id")
    tables.write_table(df, path, ["day"])
    with pytest.raises(PySparkException, match="stopped"):
        tables.overwrite_day_partitions(
            df.filter("assert_true(id < 3, 'stopped') is null"), path, ["day"], [day(0)]
        )
    assert tables.read_table(spark, path).count() == 4


def test_partition_overwrite_rejects_schema_mismatch(spark, tmp_path):
    path = f"{tmp_path}/table"
    df = small_table(spark, [(day(0), "a")], "day date, value string")
    tables.write_table(df, path, ["day"])
    with pytest.raises(SchemaError):
        tables.overwrite_day_partitions(
            df.withColumn("more", lit(1)), path, ["day"], [day(0)]
        )


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], part=lit(0), max_changes=2)
    batches = [
        [("a", 1, False), (None, 1, False), ("never there", 1, True)],
        [("b", 2, None), (None, None, False)],
        [("a", 3, True)],
        [("c", 4, False)],
        [("a", 5, False), ("c", 5, True)],
    ]
    expected = {}
    for batch_id, rows in enumerate(batches):
        table.upsert(
            small_table(
                spark, rows, f"key string, value bigint, {table.REMOVED} boolean"
            ),
            batch_id,
        )
        expected |= {key: value for key, value, _ in rows}
        expected = {
            key: value
            for key, value in expected.items()
            if (key, value, True) not in rows
        }
        assert_rows_equal(
            KeyedTable.open(spark, str(tmp_path)).read(), expected.items()
        )
    assert table.last_batch() == 4
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "slot=3",
        "slot=4",
    }


def _sum_values_by_id(rows):
    return rows.groupBy("id").agg(F.sum("value").alias("value"))


def test_keyed_table_applies_each_batch_exactly_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], part=col("id"))
    batch_df = spark.range(2).withColumn("value", lit(1).cast("long"))
    table.accumulate(batch_df, 1, _sum_values_by_id)
    with pytest.raises(PySparkException, match="stopped"):
        table.accumulate(
            batch_df.filter("assert_true(id < 1, 'stopped') is null"),
            2,
            _sum_values_by_id,
        )
    table.accumulate(batch_df, 2, _sum_values_by_id)
    # Truncate the latest manifest to simulate a crash mid-write.
    files.write_text(spark, f"{tmp_path}/_MANIFEST_1.json", '{"version": 1, "ba')
    assert table.last_batch() == 1

    for batch_id in (2, 2, 1):
        table.accumulate(batch_df, batch_id, _sum_values_by_id)
    assert_rows_equal(table.read(), [(0, 2), (1, 2)])


def test_keyed_table_accesses_only_affected_partitions_and_limits_slot_count(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], part=col("id"), max_changes=1)
    batch_df = spark.range(2).withColumn("value", lit(1).cast("long"))
    table.accumulate(batch_df, 0, _sum_values_by_id)
    unaffected_files = sorted(tmp_path.glob("part=0/*/*"))
    for batch_id in range(1, 8):
        table.accumulate(batch_df.filter("id = 1"), batch_id, _sum_values_by_id)

    assert_rows_equal(table.read(), [(0, 1), (1, 8)])
    assert (
        sorted(tmp_path.glob("part=0/*/*")) == unaffected_files
        and len(list(tmp_path.glob("part=1/slot=*"))) == 5
    )
    assert all(
        "part=1" in file for file in table.read_matching(spark.range(1, 2)).inputFiles()
    )

    # This compaction produces no rows for a directory that previously held data.
    table.upsert(batch_df.filter("id = 1").withColumn(table.REMOVED, lit(True)), 8)
    assert_rows_equal(table.read(), [(0, 1)])


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    outer_dir = Path(urlparse(scratch_folder(spark, "outside")).path)
    with scratch_scope():
        inner_dir = Path(urlparse(scratch_folder(spark, "inside")).path)
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "spark://master:7077"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
