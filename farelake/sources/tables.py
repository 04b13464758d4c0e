"""Parquet tables in the session catalog, with copy-on-write commits that keep old data readable during a write.

Every write goes to a new directory and is then committed in two steps: first to a state file next to the data, which
records the schema and the active directories, and then to the catalog. A job that fails before the commit leaves the
table unchanged, and a stale or new catalog is synced from the state file. Concurrent writers are not supported.
"""

import json
import logging
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from contextlib import suppress
from itertools import dropwhile
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.functions.checksums import checksum
from farelake.operators.joins import (
    estimate_bytes,
    is_broadcastable,
    select_broadcastable_parts,
    anti_join,
)
from farelake.session import MAX_ROWS_PER_FILE
from farelake.sources.months import (
    MAX_MONTHS_PER_TASK,
    MONTH_COL,
    repartition_by_month,
    compact_by_month,
    filter_months,
    count_rows_by_month,
    split_by_candidate_keys,
)
from farelake.sources.storage import Folder

log = logging.getLogger(__name__)

LOAD_COL = "load_no"
NO_LOAD = -1

# An input is either a table or view name, or a DataFrame.
Source = str | DataFrame

MIN_ROWS_PER_FILE = 50_000
STORED_BYTES_PER_ROW = 20

# A month spread over more loads than this is eligible for `crowded_only` compaction.
MAX_LOADS_PER_MONTH = 16

# A directory whose files average at least this many rows does not benefit from compaction.
ROWS_PER_FULL_FILE = 500_000

WRITE_PREFIX = "write_"


class _TableState(NamedTuple):
    """Contents of a state file. `folders` maps each partition, such as 'a=1/b=2' or '', to a layer-relative path."""

    version: int
    schema: dict
    partition_columns: list[str]
    folders: dict[str, str]
    facts: dict[str, Any]


class Table:
    """A table that is fully overwritten on each write."""

    partition_columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, name: str, folder: Folder):
        self.spark = spark
        self.name = name
        self.folder = folder

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._state() is not None

    def attach(self) -> None:
        """Sync the catalog entry with the state file, if the table exists."""
        if (state := self._state()) and not self._is_listed(state):
            self._list(None, state)

    def read(self) -> DataFrame:
        """Return all rows in the table."""
        self.attach()
        return self.spark.table(self.name)

    def rows(self) -> DataFrame:
        """Return all rows without the partition columns."""
        return self.read().drop(*self.partition_columns)

    def overwrite(self, rows: DataFrame, **metadata: Any) -> None:
        """Create the table or replace its schema, data and metadata. A failed write leaves the table unchanged."""
        log.info("Replacing %s", self.name)
        self._switch(rows.schema, self._write(rows, self.partition_columns), metadata)

    def adopt(self, schema: StructType, data_dir: Folder) -> None:
        """Replace the table's data with files that were already written to the same layer."""
        self._switch(schema, {"": self._below_layer(data_dir)}, {})

    def fact(self, name: str, default: Any = None) -> Any:
        """Return a table metadata value, or `default` if it is not set."""
        return state.facts.get(name, default) if (state := self._state()) else default

    def note_facts(self, **metadata: Any) -> None:
        """Set small metadata values on the table, if it exists. They persist until the next overwrite."""
        if state := self._state():
            self._switch(
                StructType.fromJson(state.schema), state.folders, state.facts | metadata
            )

    def invalidate(self) -> None:
        """Mark the table as stale because its upstream data is about to be replaced."""
        self.note_facts(is_stale=True)

    def needs_rebuild(self) -> bool:
        """Return whether the table is missing or has been invalidated since the last overwrite."""
        return not (state := self._state()) or state.facts.get("is_stale", False)

    def folders(self) -> list[Folder]:
        """Return the data directories of the current version."""
        return (
            [self.folder.parent / path for path in state.folders.values()]
            if (state := self._state())
            else []
        )

    def _state(self) -> _TableState | None:
        """Read the latest valid state. Commits alternate between two files, so one survives a crash mid-write."""
        states = []
        for slot in (0, 1):
            with suppress(json.JSONDecodeError):
                states.append(
                    _TableState(**json.loads(self.folder.read_note(f"STATE_{slot}")))
                )
        return max(states, key=lambda state: state.version, default=None)

    def _write(
        self, rows: DataFrame, columns: Sequence[str], file_rows: int | None = None
    ) -> dict[str, str]:
        """Write rows to a new, uncommitted directory and return the path of each partition."""
        output_dir, partitions = write_new(rows, self.folder, columns, file_rows), [""]
        for column in columns:
            prefixes = {
                f"{parent}{column}=": (output_dir / parent).entries(f"{column}=")
                for parent in partitions
            }
            partitions = [
                f"{prefix}{value}/"
                for prefix, values in prefixes.items()
                for value in values
            ]
        if not partitions:
            output_dir.release()
        return {
            partition.rstrip("/"): self._below_layer(output_dir / partition)
            for partition in partitions
        }

    def _change(
        self, added: dict[str, str], dropped: Collection[str] = (), **metadata: Any
    ) -> None:
        """Commit added, replaced and dropped partitions, leaving the others unchanged."""
        state = self._state()
        retained = {
            partition: path
            for partition, path in state.folders.items()
            if partition not in dropped
        }
        self._switch(
            StructType.fromJson(state.schema), retained | added, state.facts | metadata
        )

    def _switch(
        self, schema: StructType, folders: dict[str, str], metadata: dict[str, Any]
    ) -> None:
        old = self._state()
        version = old.version + 1 if old else 0
        new = _TableState(
            version,
            schema.toNullable().jsonValue(),
            [*self.partition_columns],
            folders,
            metadata,
        )
        self.folder.write_note(f"STATE_{new.version % 2}", json.dumps(new._asdict()))
        self._list(old if old and self._is_listed(old) else None, new)
        if old and not old.folders.items() <= folders.items():
            for orphan in find_orphaned_folders(self.folder, self.folders()):
                orphan.release()

    def _is_listed(self, state: _TableState) -> bool:
        catalog = self.spark.catalog
        return (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).description == f"version {state.version}"
        )

    def _list(self, listed: _TableState | None, state: _TableState) -> None:
        """Update the catalog entry from `listed` to `state`. The table is external, so no data files are modified."""
        layer = self.folder.parent
        alter = f"ALTER TABLE {self.name}"
        location = self.folder if state.partition_columns else layer / state.folders[""]
        statements, registered = [], {}
        if listed and (listed.schema, listed.partition_columns) == (
            state.schema,
            state.partition_columns,
        ):
            registered = listed.folders
            statements += (
                []
                if state.partition_columns
                else [f"{alter} SET LOCATION {location.sql}"]
            )
        else:
            columns = StructType.fromJson(state.schema).toDDL()
            partition_clause = (
                f"PARTITIONED BY ({', '.join(state.partition_columns)})"
                if state.partition_columns
                else ""
            )
            statements += [f"DROP TABLE IF EXISTS {self.name}"]
            statements += [
                f"CREATE TABLE {self.name} ({columns}) USING parquet {partition_clause} LOCATION {location.sql}"
            ]
        if dropped := [
            _partition_spec_sql(partition)
            for partition, _ in registered.items() - state.folders.items()
            if partition
        ]:
            statements += [f"{alter} DROP IF EXISTS {', '.join(dropped)}"]
        added = [
            (partition, layer / path)
            for partition, path in state.folders.items() - registered.items()
            if partition
        ]
        if added:
            statements += [
                f"{alter} ADD {' '.join(f'{_partition_spec_sql(name)} LOCATION {data_dir.sql}' for name, data_dir in added)}"
            ]
        for statement in [
            *statements,
            f"{alter} SET TBLPROPERTIES ('comment' = 'version {state.version}')",
        ]:
            self.spark.sql(statement)
        self.spark.catalog.refreshTable(self.name)

    def _below_layer(self, data_dir: Folder) -> str:
        return data_dir.uri.removeprefix(f"{self.folder.parent.uri}/").rstrip("/")


class AppendTable(Table):
    """A table that is appended to in numbered loads, partitioned by load number and month.

    Downstream tables reuse the load numbers, so their missing loads can be identified without scanning any data.
    """

    partition_columns = (LOAD_COL, MONTH_COL)

    def partitions(self) -> list[tuple[int, str]]:
        """Return the (load number, month) pair of every non-empty partition."""
        names = state.folders if (state := self._state()) else ()
        return sorted(
            (int(load_no), month)
            for load_no, month in (re.findall("=([^/]*)", name) for name in names)
        )

    def partition_sizes(self) -> dict[tuple[int, str], int]:
        """Return the row count of each (load number, month) partition without reading any data columns."""
        counts_df = (
            self.read()
            .groupBy(LOAD_COL, MONTH_COL)
            .count()
            .selectExpr(LOAD_COL, f"string({MONTH_COL})", "count")
        )
        return {
            (load_no, month): row_count
            for load_no, month, row_count in counts_df.collect()
        }

    def last_load(self) -> int:
        """Return the number of the latest non-empty load, or NO_LOAD."""
        return self.fact("last_load", NO_LOAD)

    def loads_after(self, load_no: int) -> DataFrame:
        """Return the rows of all loads after `load_no`."""
        return self.read().filter(f"{LOAD_COL} > {load_no}")

    def read_partitions(self, partitions: Iterable[tuple[int, str]]) -> DataFrame:
        """Read the given (load number, month) partitions. Partition pruning avoids listing any other files."""
        names = [f"{load_no} {month}" for load_no, month in partitions]
        return self.read().filter(F.concat_ws(" ", LOAD_COL, MONTH_COL).isin(names))

    def overwrite(self, rows: DataFrame, load_no: int = 0) -> None:
        """Overwrite the table with a single load."""
        log.info("Replacing %s", self.name)
        folders = self._write_load(rows.drop(LOAD_COL), load_no)
        self._switch(
            rows.withColumn(LOAD_COL, F.lit(load_no)).schema,
            folders,
            {"last_load": load_no} if folders else {},
        )

    def append(self, rows: DataFrame, load_no: int) -> None:
        """Append a load with schema evolution: new columns are added and missing columns are filled with nulls.

        A column whose type conflicts with the table schema is stored in a separate `<name>_<type>` column.
        """
        if not (state := self._state()):
            return self.overwrite(rows, load_no)
        log.info("Adding load %d to %s", load_no, self.name)
        table_schema = StructType.fromJson(state.schema)
        rows = rows.withColumnsRenamed(
            _renames_for_type_conflicts(rows.schema, table_schema)
        )
        merged_schema = StructType(
            [*table_schema, *_extra_fields(rows.schema, table_schema)]
        )
        folders = self._write_load(rows.to(merged_schema).drop(LOAD_COL), load_no)
        self._switch(
            merged_schema,
            state.folders | folders,
            state.facts | ({"last_load": load_no} if folders else {}),
        )

    def insert_new(
        self,
        rows: DataFrame,
        load_no: int,
        keys: Sequence[str],
        nulls_match: bool = False,
        distinct: bool = False,
    ) -> None:
        """Insert-only merge: append the rows with new keys as one load. `distinct` also drops duplicate rows.

        The key must determine the month, since only the months present in `rows` are scanned.
        """
        if self.exists():
            if not distinct and not is_broadcastable(rows):
                return self.append(
                    self._new_rows_of_large(rows, keys, nulls_match), load_no
                )
            candidates_df, _ = split_by_candidate_keys(self.read(), rows, keys)
            rows = anti_join(rows, candidates_df, keys, nulls_match)
        self.append(
            repartition_by_month(rows.distinct() if distinct else rows), load_no
        )

    def replace_partitions(
        self, partitions: Iterable[tuple[int, str]], rows: DataFrame, **metadata: Any
    ) -> None:
        """Replace the given partitions with `rows`, which must include the load and month columns."""
        self._change(
            self._write(rows, self.partition_columns),
            {_partition_path(*pair) for pair in partitions},
            **metadata,
        )

    def compact(
        self, max_load_no: int | None = None, crowded_only: bool = False
    ) -> None:
        """Compact each fragmented month into fewer files under its latest load number. The data is unchanged.

        A month's oldest loads are skipped as long as their files are already large. Loads after `max_load_no` are
        excluded, since a downstream table still needs to distinguish them. With `crowded_only`, only the smaller,
        newer loads of months exceeding MAX_LOADS_PER_MONTH are merged, which limits write amplification.
        """
        folders, loads = (
            dict(zip(self._state().folders, self.folders())) if self.exists() else {}
        ), defaultdict(dict)
        for load_no, month in self.partitions():
            if max_load_no is None or load_no <= max_load_no:
                loads[month][load_no] = folders[_partition_path(load_no, month)]
        if loads and not crowded_only:
            row_counts = self.partition_sizes()
            loads = {
                month: _skip_leading_full_loads(loads[month], month, row_counts)
                for month in loads
            }
        select_loads = (
            _recent_loads_if_over_limit if crowded_only else _all_loads_if_fragmented
        )
        to_compact = {
            month: load_nos
            for month in loads
            if (load_nos := select_loads(loads[month]))
        }
        if to_compact:
            log.info("Compacting %d months of %s", len(to_compact), self.name)
            partitions = [
                (load_no, month)
                for month, load_nos in to_compact.items()
                for load_no in load_nos
            ]
            latest_loads = F.map_from_arrays(
                F.lit(list(to_compact)),
                F.lit([max(load_nos) for load_nos in to_compact.values()]),
            )
            compacted_df = compact_by_month(
                self.read_partitions(partitions)
            ).withColumn(LOAD_COL, latest_loads[F.col(MONTH_COL).cast("string")])
            new_paths = self._write(
                compacted_df, self.partition_columns, MAX_ROWS_PER_FILE
            )
            self._change(new_paths, {_partition_path(*pair) for pair in partitions})

    def _new_rows_of_large(
        self, rows: DataFrame, keys: Sequence[str], nulls_match: bool
    ) -> DataFrame:
        """Return a large input's new rows, ready to write. Small target months are broadcast to avoid a shuffle."""
        target_df = self.read()
        month_bytes = dict.fromkeys(count_rows_by_month(rows), 0)
        for partition, folder in zip(self._state().folders, self.folders()):
            if (month := partition.rpartition("=")[2]) in month_bytes:
                month_bytes[month] += folder.size()
        small_months = select_broadcastable_parts(month_bytes)
        new_df = anti_join(
            filter_months(rows, small_months),
            filter_months(target_df, small_months),
            keys,
            nulls_match,
        )
        if len(small_months) > MAX_MONTHS_PER_TASK:
            new_df = repartition_by_month(new_df)
        if not (large_months := month_bytes.keys() - small_months):
            return new_df
        remaining_df = filter_months(rows, large_months)
        candidates_df, _ = split_by_candidate_keys(target_df, remaining_df, keys)
        return new_df.union(
            anti_join(remaining_df, candidates_df, keys, nulls_match).hint(
                "rebalance", MONTH_COL
            )
        )

    def _write_load(self, rows: DataFrame, load_no: int) -> dict[str, str]:
        return {
            f"{LOAD_COL}={load_no}/{month}": path
            for month, path in self._write(rows, [MONTH_COL]).items()
        }


class MonthPartitionedTable(Table):
    """A table partitioned by month that supports overwriting individual partitions."""

    partition_columns = (MONTH_COL,)

    def replace_months(self, rows: DataFrame, **metadata: Any) -> None:
        """Atomically overwrite the month partitions present in `rows`, leaving all others untouched."""
        log.info("Replacing months of %s", self.name)
        self._change(self._write(rows, self.partition_columns), **metadata)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Replace all existing rows that match a key in `updates_df`, and insert the unmatched updates.

        Key comparison is null-safe. The key must determine the month, and the columns must match the table's.
        """
        if not self.exists():
            return self.overwrite(repartition_by_month(updates_df))
        candidates_df, unchanged_df = split_by_candidate_keys(
            self.read(), updates_df, keys
        )
        merged_df = anti_join(
            candidates_df, updates_df, keys, nulls_match=True
        ).unionByName(updates_df)
        self.replace_months(repartition_by_month(merged_df).union(unchanged_df))


def find_mismatched_partitions(
    rows: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> list[tuple[int, str]]:
    """Return the (load number, month) partitions of `rows` whose key checksum does not match `target_df`."""
    expected_df, actual_df = (
        df.groupBy(LOAD_COL, MONTH_COL).agg(checksum(keys)) for df in (rows, target_df)
    )
    return sorted(
        map(
            tuple,
            expected_df.subtract(actual_df)
            .selectExpr(LOAD_COL, f"string({MONTH_COL})")
            .collect(),
        )
    )


def write_new(
    rows: DataFrame,
    parent: Folder,
    partition_columns: Sequence[str],
    file_rows: int | None = None,
) -> Folder:
    """Write Parquet files to a new subdirectory and return it. Partial output is cleaned up on failure."""
    folder = parent.new_child(WRITE_PREFIX)
    writer = rows.write.partitionBy(*partition_columns)
    file_rows = file_rows or (
        _target_rows_per_file(rows) if partition_columns else MAX_ROWS_PER_FILE
    )
    # Timestamps have high cardinality, so dictionary encoding is wasted work.
    for timestamp_col in (
        name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"
    ):
        writer = writer.option(f"parquet.enable.dictionary#{timestamp_col}", False)
    try:
        writer.option("maxRecordsPerFile", file_rows).parquet(
            folder.uri, compression="zstd"
        )
    except Exception:
        folder.release()
        raise
    return folder


def find_orphaned_folders(
    parent: Folder, active_folders: Iterable[Folder]
) -> list[Folder]:
    """Return the `write_new` directories in `parent`, or their partitions, that contain none of `active_folders`."""
    active_uris = {folder.uri for folder in active_folders}
    ancestor_uris = {
        uri[: slash.start()] for uri in active_uris for slash in re.finditer("/", uri)
    }
    queue = [parent / f"{WRITE_PREFIX}{name}" for name in parent.entries(WRITE_PREFIX)]
    orphans = []
    for folder in queue:
        if folder.uri in ancestor_uris:
            queue += [folder / name for name in folder.entries() if "=" in name]
        elif folder.uri not in active_uris:
            orphans.append(folder)
    return orphans


def _skip_leading_full_loads(
    loads: dict[int, Folder], month: str, row_counts: dict[tuple[int, str], int]
) -> dict[int, Folder]:
    def has_full_files(load_no: int) -> bool:
        return (
            row_counts.get((load_no, month), 0)
            >= len(loads[load_no].entries("part-")) * ROWS_PER_FULL_FILE
        )

    return {load_no: loads[load_no] for load_no in dropwhile(has_full_files, loads)}


def _all_loads_if_fragmented(loads: dict[int, Folder]) -> list[int]:
    return (
        list(loads)
        if sum(len(folder.entries("part-")) for folder in loads.values()) > 1
        else []
    )


def _recent_loads_if_over_limit(loads: dict[int, Folder]) -> list[int]:
    """Select loads to compact, skipping leading loads larger than all later ones combined (up to half the limit)."""
    if len(loads) <= MAX_LOADS_PER_MONTH:
        return []
    sizes = [folder.size() for folder in loads.values()]
    num_skipped = 0
    while num_skipped < MAX_LOADS_PER_MONTH // 2 and sizes[num_skipped] > sum(
        sizes[num_skipped + 1 :]
    ):
        num_skipped += 1
    return list(loads)[num_skipped:]


def _partition_path(load_no: int, month: str) -> str:
    return f"{LOAD_COL}={load_no}/{MONTH_COL}={month}"


def _partition_spec_sql(partition: str) -> str:
    values = (
        f"{column} = '{value}'"
        for column, value in (part.split("=") for part in partition.split("/"))
    )
    return f"PARTITION ({', '.join(values)})"


def _target_rows_per_file(rows: DataFrame) -> int:
    """Return a per-file row limit that targets about 100 files, so a skewed month can be read in parallel."""
    return min(
        max(estimate_bytes(rows) // STORED_BYTES_PER_ROW // 100, MIN_ROWS_PER_FILE),
        MAX_ROWS_PER_FILE,
    )


def _extra_fields(schema: StructType, table_schema: StructType) -> StructType:
    names = {name.lower() for name in table_schema.names}
    return StructType(
        [field for field in schema.toNullable() if field.name.lower() not in names]
    )


def _renames_for_type_conflicts(
    schema: StructType, table_schema: StructType
) -> dict[str, str]:
    types = {field.name.lower(): field.dataType for field in table_schema.toNullable()}
    return {
        field.name: f"{field.name}_{re.sub('[^a-z0-9]+', '_', field.dataType.simpleString()).strip('_')}"
        for field in schema.toNullable()
        if types.get(field.name.lower(), field.dataType) != field.dataType
    }
