"""Builders for small input tables. All ids, names and URLs in the tests are synthetic."""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clickweave.events.staging import flatten_events
from clickweave.functions.times import MICROS_PER_DAY
from clickweave.settings import DEFAULTS, Settings
from clickweave.sources.schemas import SCHEMAS, WEB_EVENTS

FIRST_DAY = dt.date(2024, 1, 1)
MIDNIGHT = (FIRST_DAY - dt.date(1970, 1, 1)).days * MICROS_PER_DAY

_event_ids = itertools.count(1)


def day(offset: int) -> dt.date:
    """Return the date ``offset`` days after ``FIRST_DAY``, which is a Monday."""
    return FIRST_DAY + dt.timedelta(days=offset)


def entries(values: Mapping[str, object]) -> list[dict]:
    """Build a key-value list with each value in the field for its type. None values are skipped."""
    fields = {str: "string_value", int: "int_value", float: "double_value"}
    return [
        {"key": key, "value": {fields[type(value)]: value}}
        for key, value in values.items()
        if value is not None
    ]


def event(
    name: str | None = "page_view",
    at: int = 0,
    client: str | None = "c",
    session: int | None = 1,
    **more,
) -> dict:
    """Build a raw event ``at`` microseconds after ``MIDNIGHT``.

    Extra keyword arguments set the column of the same name if there is one, and become event parameters otherwise.
    """
    overrides = {
        column: more.pop(column) for column in WEB_EVENTS.names if column in more
    }
    return {
        "event_id": next(_event_ids),
        "exported_at": dt.datetime.combine(FIRST_DAY, dt.time(), dt.UTC)
        + dt.timedelta(microseconds=at),
        "event_date": day(at // MICROS_PER_DAY),
        "event_timestamp": MIDNIGHT + at,
        "event_name": name,
        "property_id": "p",
        "stream_id": "s",
        "user_pseudo_id": client,
        "event_params": entries({"session_id": session, **more}),
        **overrides,
    }


def cost_row(day_offset: int = 0, platform: str = "google_ads", **columns) -> dict:
    """Build an ad or campaign report row dated ``day_offset`` days after ``FIRST_DAY``."""
    return {"date_day": day(day_offset), "platform": platform, **columns}


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the input table's declared schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the input table's declared schema."""
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def flat(
    spark: SparkSession, events: Iterable[dict], settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten raw events into the DataFrame that the models expect."""
    return flatten_events(make_input_df(spark, "web_events", events), settings)


def write_inputs(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        add_file(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)


def add_file(data_dir: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to an input table. An atomic rename keeps streams from reading a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir())):04}.parquet"
    pq.write_table(arrow_table(table_name, rows), table_dir / f"_{name}")
    (table_dir / f"_{name}").rename(table_dir / name)
