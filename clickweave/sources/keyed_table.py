"""A Parquet table with one row per key, updated in numbered batches."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    struct,
)
from pyspark.sql.types import StructType

from clickweave.functions.columns import named
from clickweave.operators.lookups import null_safe_join
from clickweave.sources import files
from clickweave.sources.schemas import SchemaError
from clickweave.sources.scratch import materialize
from clickweave.sources.tables import empty_table, overwrite_partitions, small_table

_BATCH, _PART, _SLOT = "_batch", "part", "slot"
_MANIFESTS = ("_MANIFEST_0.json", "_MANIFEST_1.json")
_MAX_PARTS = 1024


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose upserts read and write only the affected partitions.

    Each batch adds a delta directory to every partition it affects, and readers take the latest row for each key.
    A partition with more than ``max_changes`` deltas is compacted instead. Each partition's directories are slots in
    a small ring buffer, so superseded rows are eventually overwritten and storage stays bounded. A batch is committed
    once the manifest lists its directories: partially written batches are invisible, and replayed ones are skipped.
    """

    REMOVED: ClassVar[str] = "_removed"
    """Optional tombstone column. Upserting a row with this set to true deletes its key."""

    spark: SparkSession
    path: str
    keys: Sequence[str]
    part: Column | None = None
    """Integer partition expression derived from the keys, such as a day. A batch should affect few partitions."""
    time_column: str | None = None
    """Integer column whose value never decreases between versions of a row."""
    max_changes: int = 8

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table for reading, loading its key columns from the manifest."""
        return cls(spark, path, cls(spark, path, ())._stored_manifest()["keys"])

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._manifest()["batch"]

    def note(self) -> Any:
        """Return the metadata that the last batch saved for the next one."""
        return self._manifest().get("note")

    def read(self) -> DataFrame:
        """Return the current rows without internal (underscore-prefixed) columns."""
        manifest = self._stored_manifest()
        df = self._current(manifest, manifest["parts"])
        return df.drop(*(column for column in df.columns if column.startswith("_")))

    def read_matching(self, keys_df: DataFrame, since: int | None = None) -> DataFrame:
        """Return the current rows that match a row of ``keys_df``, which holds only key columns.

        If ``since``, a lower bound on the time column, is given, a subset of the key columns is enough.
        """
        manifest = self._stored_manifest()
        if since is None:
            partition_ids = {
                str(partition)
                for (partition,) in keys_df.select(self._part_number())
                .distinct()
                .collect()
            }
            partitions = {
                partition: slots
                for partition, slots in manifest["parts"].items()
                if partition in partition_ids
            }
        else:
            partitions = {
                partition: [entry for entry in slots if entry["latest"] >= since]
                for partition, slots in manifest["parts"].items()
            }

        def filter_matching(versions_df: DataFrame) -> DataFrame:
            recent_df = (
                versions_df
                if since is None
                else versions_df.filter(col(self.time_column) >= since)
            )
            return null_safe_join(
                recent_df, keys_df.distinct(), keys_df.columns, "left_semi"
            )

        return self._current(manifest, partitions, filter_matching)

    def upsert(self, df: DataFrame, batch_id: int, note: Any = None) -> None:
        """Insert or replace the rows of ``df``, whose keys must be unique. Batch IDs must increase."""
        manifest = self._manifest()
        if batch_id <= manifest["batch"]:
            return
        is_removed = (
            col(self.REMOVED).eqNullSafe(True)
            if self.REMOVED in df.columns
            else lit(False)
        )
        changes_df = df.withColumns(
            {self.REMOVED: is_removed, _BATCH: lit(batch_id).cast("long")}
        )
        if (
            "schema" in manifest
            and _schema(manifest).simpleString() != changes_df.schema.simpleString()
        ):
            raise SchemaError(f"{self.path} holds other columns than this batch")

        updated_partitions = self._write(materialize(changes_df, "changes"), manifest)
        version = manifest["version"] + 1
        manifest = {
            "version": version,
            "batch": batch_id,
            "note": note,
            "keys": list(self.keys),
            "schema": changes_df.schema.jsonValue(),
            "parts": manifest["parts"] | updated_partitions,
        }
        # Alternate between two files so the previous manifest survives an interrupted write.
        files.write_text(
            self.spark, f"{self.path}/{_MANIFESTS[version % 2]}", json.dumps(manifest)
        )

    def accumulate(
        self,
        df: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
        note: Any = None,
    ) -> None:
        """Apply ``combine`` to a batch's partial aggregates and the stored rows with the same keys, then upsert."""
        if 0 <= self.last_batch() < batch_id:
            df = materialize(df, "batch")
            df = df.unionByName(
                self.read_matching(df.select(*self.keys)).select(
                    *map(named, df.columns)
                )
            )
        self.upsert(combine(df), batch_id, note)

    def _write(self, changes_df: DataFrame, manifest: dict) -> dict[str, list[dict]]:
        """Write to the next slot of each affected partition and return those partitions' active slots."""
        partition_stats = changes_df.groupBy(self._part_number().cast("string"))
        partition_stats = partition_stats.agg(
            F.max(self.time_column or lit(0)), bool_and(self.REMOVED)
        )
        updated_partitions = {}
        to_compact = {}
        delete_only_dirs = []
        for partition, max_time, is_delete_only in partition_stats.collect():
            slots = manifest["parts"].get(partition, [])
            # The ring buffer has two spare slots so the next batch does not overwrite files a reader has opened.
            next_slot = (slots[-1]["slot"] + 1) % (self.max_changes + 4) if slots else 0
            if len(slots) > self.max_changes:
                to_compact[partition], max_time, slots = (
                    slots,
                    max(max_time, *(entry["latest"] for entry in slots)),
                    [],
                )
            updated_partitions[partition] = [
                *slots,
                {"slot": next_slot, "latest": max_time},
            ]
            if is_delete_only:
                delete_only_dirs.append(self._folder(partition, next_slot))

        if to_compact:
            changes_df = self._newest(
                self._versions(manifest, to_compact).unionByName(changes_df)
            )
        targets = [
            (int(partition), slots[-1]["slot"], len(slots) == 1)
            for partition, slots in updated_partitions.items()
        ]
        targets = broadcast(
            small_table(
                self.spark, targets, f"{_PART} int, {_SLOT} int, _is_whole boolean"
            )
        )
        assigned_df = changes_df.withColumn(_PART, self._part_number()).join(
            targets, _PART
        )
        output_df = assigned_df.filter(~(col("_is_whole") & col(self.REMOVED))).drop(
            "_is_whole"
        )
        overwrite_partitions(output_df, self.path, [_PART, _SLOT], delete_only_dirs)
        return updated_partitions

    def _current(
        self,
        manifest: dict,
        partitions: Mapping[str, list],
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        single_slot = {
            partition: slots
            for partition, slots in partitions.items()
            if len(slots) == 1
        }
        multi_slot = {
            partition: slots
            for partition, slots in partitions.items()
            if len(slots) > 1
        }
        df = row_filter(self._versions(manifest, single_slot)).union(
            self._newest(row_filter(self._versions(manifest, multi_slot)))
        )
        return df.filter(~col(self.REMOVED)).drop(_BATCH, self.REMOVED)

    def _versions(self, manifest: dict, partitions: Mapping[str, list]) -> DataFrame:
        slot_dirs = [
            self._folder(partition, entry["slot"])
            for partition, slots in partitions.items()
            for entry in slots
        ]
        schema = _schema(manifest)
        return (
            self.spark.read.schema(schema).parquet(*slot_dirs)
            if slot_dirs
            else empty_table(self.spark, schema)
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        values = struct(
            *(
                named(column)
                for column in versions_df.columns
                if column not in self.keys
            )
        )
        latest_df = versions_df.groupBy(*self.keys).agg(
            max_by(values, _BATCH).alias("newest")
        )
        return latest_df.select(*self.keys, "newest.*").select(
            *map(named, versions_df.columns)
        )

    def _folder(self, partition: str, slot: int) -> str:
        return f"{self.path}/{_PART}={partition}/{_SLOT}={slot}"

    def _part_number(self) -> Column:
        return coalesce(pmod(self.part, lit(_MAX_PARTS)), lit(0)).cast("int")

    def _manifest(self) -> dict:
        manifests = filter(
            None,
            (files.read_json(self.spark, f"{self.path}/{name}") for name in _MANIFESTS),
        )
        return max(
            manifests,
            key=lambda manifest: manifest["version"],
            default={"version": -1, "batch": -1, "parts": {}},
        )

    def _stored_manifest(self) -> dict:
        manifest = self._manifest()
        if manifest["batch"] < 0:
            raise FileNotFoundError(f"no batch has been merged into {self.path}")
        return manifest


def _schema(manifest: dict) -> StructType:
    return StructType.fromJson(manifest["schema"])
