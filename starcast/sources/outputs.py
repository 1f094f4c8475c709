"""Atomic publishing of a job's Parquet tables.

A run writes its tables to new paths inside the output folder and then commits one versioned JSON
manifest that references them. Readers use the latest manifest. A rerun therefore replaces the
output, an interrupted run has no visible effect, and no file is ever overwritten or deleted::

    <folder>/_versions/00000001.json
    <folder>/<table>/<write id>/part-*.parquet

Appends and upserts add parts to a table. Small parts are compacted periodically, so the cost of a
change is proportional to its size and the manifest stays small.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from starcast.operators.frames import union_all
from starcast.operators.joins import lookup_distinct
from starcast.session import map_concurrently
from starcast.sources import files
from starcast.sources.scratch import releasing_spills, new_scratch_path
from starcast.sources.sized import SizedTable, materialize, size_metrics

log = logging.getLogger(__name__)

# A table is compacted when it would exceed this number of parts.
MAX_PARTS = 16


class TablePart(NamedTuple):
    """The data from one write to a table. The path is relative to the output folder."""

    path: str
    n_rows: int
    n_bytes: int


@dataclass(frozen=True)
class TableEntry:
    """Manifest metadata for one table.

    In a table with ``keys``, a row supersedes any row with the same key in an earlier part.
    """

    parts: list[TablePart]
    schema: dict[str, Any]
    n_rows: int
    keys: list[str] = field(default_factory=list)


@dataclass
class OutputSnapshot:
    """One version of an output folder: its tables, and a summary of the run that wrote it."""

    spark: SparkSession
    folder: str
    version: int = 0
    entries: dict[str, TableEntry] = field(default_factory=dict)
    summary: dict[str, Any] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Read a table's current rows. For an upserted table, return the latest row per key."""
        return self._read(self.entries[name], self.entries[name].parts)

    def sized(self, name: str) -> SizedTable:
        n_bytes = sum(part.n_bytes for part in self.entries[name].parts)
        return SizedTable(self.table(name), self.count(name), n_bytes)

    def count(self, name: str) -> int:
        return self.entries[name].n_rows

    def revise(self) -> Draft:
        """Begin a transaction from this snapshot's tables and summary, without copying data."""
        return Draft(
            self.spark,
            self.folder,
            self.version + 1,
            {**self.entries},
            {**self.summary},
        )

    def _read(self, entry: TableEntry, parts: Sequence[TablePart]) -> DataFrame:
        """Merge consecutive parts on read. The base part isn't shuffled if the deltas are small."""
        if not entry.keys or len(parts) < 2:
            reader = self.spark.read.schema(StructType.fromJson(entry.schema))
            return reader.parquet(*(f"{self.folder}/{part.path}" for part in parts))
        base_df, *delta_dfs = (self._read(entry, [part]) for part in parts)
        deltas_df = union_all(
            df.withColumn("part_no", lit(i)) for i, df in enumerate(delta_dfs)
        )
        latest_row = max_by(struct(*base_df.columns), "part_no").alias("newest")
        updates_df = deltas_df.groupBy(*entry.keys).agg(latest_row).select("newest.*")
        _, n_rows, n_bytes = zip(*parts[1:])
        delta_keys = SizedTable(
            deltas_df.select(*entry.keys), sum(n_rows), sum(n_bytes)
        )
        return lookup_distinct(
            base_df, delta_keys, entry.keys, "left_anti"
        ).unionByName(updates_df)


class Draft(OutputSnapshot):
    """An uncommitted version. It can read its own writes; other readers see them after commit."""

    def write(self, **tables: DataFrame) -> Draft:
        """Write tables, replacing any existing tables with the same names."""
        self.entries.update(self._store(tables))
        return self

    def append(self, **tables: DataFrame) -> Draft:
        """Append rows to tables, creating those that don't exist yet."""
        for name, entry in self._store(tables).items():
            self._extend(name, entry)
        return self

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> Draft:
        """Upsert rows into a table with one row per key, writing only new or changed rows.

        ``merge_fn`` must reduce any union of existing and incoming rows to one row per key.
        """
        if name not in self.entries:
            self.write(**{name: merge_fn(df)})
            self.entries[name] = replace(self.entries[name], keys=list(keys))
            return self
        if self.entries[name].keys != list(keys):
            raise ValueError(
                f"the keys of {name} are {self.entries[name].keys}, not {list(keys)}"
            )
        incoming = materialize(merge_fn(df))
        matched_df = lookup_distinct(
            self.table(name), incoming.select(*keys), keys, "left_semi"
        )
        existing = materialize(matched_df)
        merged_df = merge_fn(existing.frame.unionByName(incoming.frame))
        changed = materialize(merged_df.subtract(existing.frame))
        if changed.n_rows:
            entry = self._store({name: changed.frame})[name]
            self._extend(name, replace(entry, n_rows=incoming.n_rows - existing.n_rows))
        return self

    def keep_copy(self, name: str, copy_name: str) -> Draft:
        """Shallow-clone a table as ``copy_name``, unless that already exists. No data is copied."""
        self.entries.setdefault(copy_name, self.entries[name])
        return self

    def distribute(
        self, df: DataFrame, by: str, tables: Mapping[str, Sequence[str]]
    ) -> Draft:
        """Append each row to the table named in its ``by`` column, in one partitioned write.

        ``tables`` maps each target table to its columns.
        """
        path = f"by_{by}/{uuid.uuid4().hex}"
        observation = Observation()
        table_dfs = {name: df.select(*columns) for name, columns in tables.items()}
        metrics = (
            struct(*size_metrics(table_dfs[n], f"{by} = '{n}'")).alias(n)
            for n in tables
        )
        df.observe(observation, *metrics).write.partitionBy(by).parquet(
            f"{self.folder}/{path}"
        )
        for name, (n_rows, n_bytes) in observation.get.items():
            part = TablePart(f"{path}/{by}={name}", n_rows, n_bytes)
            self._extend(
                name, TableEntry([part], table_dfs[name].schema.jsonValue(), n_rows)
            )
        return self

    def report(self, **values: Any) -> Draft:
        """Add JSON-serializable values to the run summary."""
        self.summary.update(values)
        return self

    def commit(self) -> OutputSnapshot:
        """Publish this version. Fails if another run has committed since the transaction began."""
        entries = {name: asdict(entry) for name, entry in self.entries.items()}
        manifest = json.dumps({"summary": self.summary, "tables": entries}, indent=1)
        files.create_atomically(
            self.spark, _manifest_path(self.folder, self.version), manifest
        )
        log.info(
            "published version %d of %s: %s", self.version, self.folder, self.summary
        )
        return _parse_manifest(self.spark, self.folder, self.version, manifest)

    def _extend(self, name: str, delta: TableEntry) -> None:
        existing = self.entries.get(name, TableEntry([], delta.schema, 0))
        parts = [part for part in existing.parts + delta.parts if part.n_rows]
        entry = TableEntry(
            parts, delta.schema, existing.n_rows + delta.n_rows, existing.keys
        )
        self.entries[name] = (
            entry if len(parts) <= MAX_PARTS else self._compact(name, entry)
        )

    def _compact(self, name: str, entry: TableEntry) -> TableEntry:
        """Compact the last two parts, plus preceding parts no larger than all their successors."""
        parts, start = entry.parts, len(entry.parts) - 2
        while start and parts[start - 1].n_rows <= sum(
            part.n_rows for part in parts[start:]
        ):
            start -= 1
        compacted = self._store({name: self._read(entry, parts[start:])})[name]
        return replace(entry, parts=parts[:start] + compacted.parts)

    def _store(self, tables: Mapping[str, DataFrame]) -> dict[str, TableEntry]:
        def write_table(name: str) -> TableEntry:
            df = tables[name]
            path = f"{name}/{uuid.uuid4().hex}"
            observation = Observation()
            df.observe(observation, *size_metrics(df)).write.parquet(
                f"{self.folder}/{path}"
            )
            part = TablePart(path, **observation.get)
            return TableEntry([part], df.schema.jsonValue(), part.n_rows)

        return dict(zip(tables, map_concurrently(self.spark, write_table, tables)))


def _manifest_path(folder: str, version: int) -> str:
    return f"{folder}/_versions/{version:08d}.json"


def _parse_manifest(
    spark: SparkSession, folder: str, version: int, text: str
) -> OutputSnapshot:
    manifest = json.loads(text)
    entries = {
        name: TableEntry(
            **{**entry, "parts": [TablePart(*part) for part in entry["parts"]]}
        )
        for name, entry in manifest["tables"].items()
    }
    return OutputSnapshot(spark, folder, version, entries, manifest["summary"])


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return ``folder``, defaulting to a new path in the scratch folder."""
    return folder or new_scratch_path(spark, "output")


def open_output(spark: SparkSession, folder: str | None) -> OutputSnapshot:
    """Return a folder's latest snapshot, or an empty version 0 if nothing has been published."""
    folder = resolve_output_folder(spark, folder)
    version = _find_latest_version(spark, folder)
    if not version:
        return OutputSnapshot(spark, folder)
    manifest = files.read_text(spark, _manifest_path(folder, version))
    return _parse_manifest(spark, folder, version, manifest)


def _find_latest_version(spark: SparkSession, folder: str) -> int:
    """Find the latest version by exponential search, avoiding a directory listing.

    Relies on version numbers being contiguous.
    """

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _manifest_path(folder, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing)


def read_output(spark: SparkSession, folder: str) -> OutputSnapshot:
    """Return a folder's latest snapshot, raising if nothing has been published."""
    output = open_output(spark, folder)
    if not output.version:
        raise FileNotFoundError(f"nothing has been published to {folder}")
    return output


def begin_transaction(spark: SparkSession, folder: str | None) -> Draft:
    """Begin an empty transaction that replaces the folder's tables on commit."""
    current = open_output(spark, folder)
    return Draft(spark, current.folder, current.version + 1)


def publish(
    spark: SparkSession, folder: str | None, **tables: DataFrame
) -> OutputSnapshot:
    """Atomically replace the folder's contents with the given tables."""
    return begin_transaction(spark, folder).write(**tables).commit()


def publish_idempotently(
    spark: SparkSession,
    folder: str,
    inputs: Mapping[str, Any],
    fill: Callable[[Draft], object],
) -> OutputSnapshot:
    """Run and publish a stage, skipping ``fill`` if the latest version has the same ``inputs``."""
    current = open_output(spark, folder)
    if current.summary.get("inputs") == json.loads(json.dumps(inputs)):
        log.info("%s is up to date", folder)
        return current
    txn = Draft(spark, folder, current.version + 1)
    with releasing_spills():
        fill(txn)
    return txn.report(inputs=inputs).commit()
