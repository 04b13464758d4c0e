"""Full and incremental loads of the zone lookup and trips from raw through bronze and silver to gold.

Only bronze is merged by key, and only against the months present in an upload. Downstream tables append
the loads they are missing without reading or rewriting their history. Each step determines its work from
persisted state alone, so a run that fails at any point can be recovered by rerunning it.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.calendar import month_start
from farelake.functions.checksums import checksum
from farelake.plans import layers, quality, revenue
from farelake.schemas import (
    MERGE_KEY,
    PICKUP_COL,
    REQUIRED_COLUMNS,
    TRIP_KEY,
    UPLOAD_SCHEMA,
)
from farelake.session import Scratch, run_concurrently
from farelake.sources.lakehouse import DEFAULT_NAME, Lakehouse
from farelake.sources.months import (
    MONTH_COL,
    repartition_if_mixed_months,
    compact_by_month_if_large,
    filter_months,
    count_rows_by_month,
    find_mismatched_months,
)
from farelake.sources.tables import (
    LOAD_COL,
    NO_LOAD,
    AppendTable,
    MonthPartitionedTable,
    Source,
    Table,
    find_mismatched_partitions,
)


def raw_to_gold(
    spark: SparkSession,
    lookup: Source,
    first_upload: Source,
    incremental_uploads: Collection[Source],
    location: str,
    name: str = DEFAULT_NAME,
) -> Lakehouse:
    """Build a lakehouse from scratch through to gold: load the lookup, run the first load, then apply each upload in order."""
    lake = Lakehouse(spark, location, name)
    load_lookup(lake, lookup)
    first_load(lake, first_upload)
    for upload in incremental_uploads:
        incremental_load(lake, upload)
    if not incremental_uploads:
        lake.stage_trips.overwrite(
            prepare_bronze_rows(lake, first_upload).filter("false")
        )
    return lake


def load_lookup(lake: Lakehouse, source: Source) -> None:
    """Write the zone lookup unchanged to all three layers. If ids or names changed, the next load rebuilds gold."""
    lookup = lake.read(source)
    if not {"locationid", "zone"} <= {column.lower() for column in lookup.columns}:
        raise ValueError("A zone list needs the columns locationid and zone")
    with Scratch(lake.spark) as scratch:
        lookup = scratch.store(lookup)
        names_checksum = _zone_names_checksum(lookup)
        if names_checksum != lake.bronze_lookup.fact("zone_names"):
            lake.gold_trips.invalidate()
            lake.gold_months.invalidate()
        lookup_tables = (lake.bronze_lookup, lake.silver_lookup, lake.gold_lookup)
        run_concurrently(
            lake.spark,
            *(
                partial(table.overwrite, lookup, zone_names=names_checksum)
                for table in lookup_tables
            ),
        )


def refresh_lookup(lake: Lakehouse, source: Source) -> None:
    """Load a new zone lookup release and update the zone names in gold immediately. Bronze and silver trips are unchanged."""
    load_lookup(lake, source)
    update_gold_layer(lake)


def first_load(lake: Lakehouse, source: Source) -> None:
    """Overwrite bronze, silver, the hourly summary and gold from one source table, and publish both views."""
    _require_tables(lake.bronze_lookup)
    replace_bronze(lake, source)
    layers.publish_views(lake)
    merge_into_silver(lake)
    update_gold_layer(lake)


def incremental_load(
    lake: Lakehouse, source: Source, keys: Sequence[str] = MERGE_KEY
) -> None:
    """Load one upload through to gold, inserting complete trips with new keys. The load is idempotent."""
    _require_tables(lake.bronze_lookup, lake.bronze_trips)
    merge_upload_into_bronze(lake, source, keys)
    merge_into_silver(lake)
    update_gold_layer(lake)


def replace_bronze(lake: Lakehouse, source: Source) -> None:
    """Overwrite bronze with the complete rows of the source. Downstream tables then need a rebuild."""
    df = prepare_bronze_rows(lake, source)
    lake.silver_trips.invalidate()
    lake.bronze_trips.overwrite(repartition_if_mixed_months(df))


def merge_upload_into_bronze(
    lake: Lakehouse, source: Source, keys: Sequence[str] = MERGE_KEY
) -> None:
    """Overwrite the staging table with an upload's complete rows, and insert those whose key is not in bronze.

    Rows that share a new key are all inserted, and rows with an existing key are skipped even if other columns differ.
    Merging on `TRIP_KEY` also keeps distinct trips with identical timestamps. Key comparison is null-safe.
    """
    _require_pickup_in_keys(keys)
    lake.stage_trips.overwrite(prepare_bronze_rows(lake, source))
    has_nullable_keys = not set(keys) <= set(REQUIRED_COLUMNS)
    # Reconciliation may have advanced silver's load number past bronze's.
    load_no = max(lake.bronze_trips.last_load(), lake.silver_trips.last_load(), 0) + 1
    lake.bronze_trips.insert_new(
        lake.stage_trips.read(), load_no, keys, nulls_match=has_nullable_keys
    )


def merge_into_silver(lake: Lakehouse) -> None:
    """Run an insert-only merge of bronze into silver.

    Bronze only inserts a row if no earlier load contains its key. The rows missing from silver are
    therefore exactly those in the loads it has not processed, so no second join is needed to find them.
    """
    if lake.silver_trips.needs_rebuild():
        _invalidate_gold_layer(lake)
    elif stale_months := lake.silver_trips.fact("stale_months"):
        unaffected_silver, unaffected_bronze = _unaffected_partitions(
            lake.silver_trips, lake.bronze_trips
        )
        silver_counts = count_rows_by_month(
            lake.silver_trips.read_partitions(unaffected_silver)
        )
        # Trips lost from silver, or restored by reconciliation, are not under the same load number as in bronze.
        if silver_counts != count_rows_by_month(
            lake.bronze_trips.read_partitions(unaffected_bronze)
        ):
            invalidate_months(lake.silver_trips, stale_months)
        invalidate_months(
            lake.gold_trips, stale_months, lake.silver_trips.fact("stale_since", 0)
        )
        lake.gold_hourly_revenue.invalidate()
        lake.gold_months.invalidate()
    _sync_derived_table(
        lake.silver_trips,
        lake.bronze_trips,
        lambda bronze: layers.to_stored_silver(bronze, keep=[MONTH_COL]),
    )


def reconcile_silver(lake: Lakehouse, keys: Sequence[str] = MERGE_KEY) -> DataFrame:
    """Merge all of bronze into silver by key, and return the inserted rows.

    Unlike `merge_into_silver`, this does not rely on load numbers, so it also restores trips lost from
    silver. Gold may still contain those trips, so it is rebuilt on its next update. Only loads with mismatched
    checksums within a month are joined. `keys` should match the merge key used for bronze.
    """
    _require_pickup_in_keys(keys)
    silver = lake.silver_trips
    if silver.needs_rebuild():
        merge_into_silver(lake)
        return silver.rows()
    previous_load = silver.last_load()
    load_no = max(previous_load + 1, lake.bronze_trips.last_load())
    expected = layers.to_silver(lake.bronze_trips.read(), keep=[LOAD_COL, MONTH_COL])
    keys = layers.to_silver_column_names(keys)
    if months := find_mismatched_months(expected, silver.read(), keys):
        partitions = find_mismatched_partitions(
            filter_months(expected, months), filter_months(silver.read(), months), keys
        )
        df = layers.to_stored_silver(
            lake.bronze_trips.read_partitions(partitions), keep=[MONTH_COL]
        )
        _invalidate_gold_layer(lake)
        silver.insert_new(df, load_no, keys, nulls_match=True)
    return silver.loads_after(previous_load).drop(LOAD_COL, MONTH_COL)


def update_gold_layer(lake: Lakehouse) -> None:
    """Sync the hourly summary, gold trips and, if it exists, the monthly copy of gold with silver."""
    for shared_input in (lake.silver_trips, lake.bronze_lookup):
        shared_input.attach()
    steps = [lambda: update_hourly_summary(lake), lambda: update_gold_trips(lake)]
    if lake.gold_months.exists():
        steps.append(lambda: refresh_gold_months(lake))
    run_concurrently(lake.spark, *steps)


def update_gold_trips(lake: Lakehouse) -> None:
    """Append new silver trips to gold, or rebuild gold if the zone lookup or bronze was replaced."""
    lookup = lake.bronze_lookup.read()
    _sync_derived_table(
        lake.gold_trips,
        lake.silver_trips,
        lambda silver: layers.to_gold(silver, lookup, keep=[MONTH_COL]),
    )


def update_hourly_summary(lake: Lakehouse) -> None:
    """Add new silver trips to the hourly fare totals without re-aggregating the history.

    The summary records its last processed load as a high-water mark, which prevents double counting.
    """
    summary = lake.gold_hourly_revenue
    silver = lake.silver_trips
    latest_load = silver.last_load()
    if summary.needs_rebuild():
        summary.overwrite(revenue.hourly_summary(silver.read()), last_load=latest_load)
    elif (synced_load := summary.fact("last_load", NO_LOAD)) < latest_load:
        increment = revenue.hourly_summary(silver.loads_after(synced_load))
        summary.overwrite(
            revenue.merge_hourly_summaries(summary.read(), increment),
            last_load=latest_load,
        )


def refresh_gold_months(lake: Lakehouse) -> None:
    """Maintain a copy of gold with one partition per month, rewriting only the months with new trips.

    Gold itself splits a month across all loads that wrote to it. This copy is intended for exports and
    queries that read whole months. Each row records the silver load it came from.
    """
    table = lake.gold_months
    silver = lake.silver_trips
    needs_rebuild = table.needs_rebuild()
    synced_load = NO_LOAD if needs_rebuild else table.fact("last_load", NO_LOAD)
    new_partitions = [
        (load_no, month)
        for load_no, month in silver.partitions()
        if load_no > synced_load
    ]
    affected_trips = filter_months(
        silver.read(), {month for _, month in new_partitions}
    )
    df = layers.to_gold(
        affected_trips, lake.bronze_lookup.read(), keep=[LOAD_COL, MONTH_COL]
    )
    if needs_rebuild:
        table.overwrite(df, last_load=silver.last_load())
    elif new_partitions:
        table.replace_months(df, last_load=silver.last_load())


def upsert_trips(
    lake: Lakehouse, source: Source, keys: Sequence[str] = TRIP_KEY
) -> MonthPartitionedTable:
    """Upsert into a separate bronze table that holds the latest version of each trip, and return that table.

    Complete source rows replace all stored rows with the same key. Incomplete rows are ignored.
    The table contains the trip columns, plus `upload_no` if the source provides it.
    """
    _require_pickup_in_keys(keys)
    table = lake.table("bronze", "corrected_trips", MonthPartitionedTable)
    table.upsert(
        prepare_bronze_rows(lake, source)
        .to(UPLOAD_SCHEMA)
        .withColumn(MONTH_COL, month_start(PICKUP_COL)),
        keys,
    )
    return table


def quarantine_incomplete(lake: Lakehouse, source: Source) -> Table:
    """Overwrite the quarantine table with the incomplete source rows that the loads drop, and return that table."""
    table = lake.table("bronze", "incomplete_trips")
    table.overwrite(quality.incomplete_trips(layers.conform_trips(lake.read(source))))
    return table


def invalidate_months(
    table: AppendTable, months: Collection[str], since: int = 0
) -> None:
    """Mark the given months as stale from load `since` onwards, ahead of a change to the upstream table."""
    if already_stale := table.fact("stale_months", ()):
        since = min(since, table.fact("stale_since", 0))
    table.note_facts(stale_months=sorted({*already_stale, *months}), stale_since=since)


def prepare_bronze_rows(lake: Lakehouse, source: Source) -> DataFrame:
    """Return the complete source rows conformed to the bronze schema, with the month partition column added."""
    return layers.to_bronze(layers.conform_trips(lake.read(source))).withColumn(
        MONTH_COL, month_start(PICKUP_COL)
    )


def _sync_derived_table(
    target: AppendTable,
    source: AppendTable,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Sync a derived table with its source: rebuild it if needed, otherwise replace stale partitions and append new loads."""
    latest_load = source.last_load()
    if target.needs_rebuild():
        return target.overwrite(
            transform(compact_by_month_if_large(source.loads_after(NO_LOAD))),
            max(latest_load, 0),
        )
    synced_load = target.last_load()
    if stale_months := target.fact("stale_months"):
        stale_partitions, changed_partitions = (
            [
                part
                for part in table.partitions()
                if part[0] <= synced_load
                and part[1] in stale_months
                and part not in unaffected
            ]
            for table, unaffected in zip(
                (target, source), _unaffected_partitions(target, source)
            )
        )
        df = transform(source.read_partitions(changed_partitions)).withColumn(
            LOAD_COL, F.lit(synced_load)
        )
        target.replace_partitions(stale_partitions, df, stale_months=[])
    if synced_load < latest_load:
        target.append(
            transform(compact_by_month_if_large(source.loads_after(synced_load))),
            latest_load,
        )


def _unaffected_partitions(
    target: AppendTable, source: AppendTable
) -> list[set[tuple[int, str]]]:
    """Return the target and source partitions in the target's stale months that are unaffected by the change.

    Compaction only merges consecutive loads of a month, under the highest of their load numbers. Up to a load number
    present in both tables, they therefore contain the same trips, regardless of how each was compacted.
    """
    months = target.fact("stale_months")
    since = target.fact("stale_since", 0)
    partition_sets = set(target.partitions()), set(source.partitions())
    cutoffs = {
        month: load
        for load, month in sorted(set.intersection(*partition_sets))
        if month in months and load < since
    }
    return [
        {
            (load, month)
            for load, month in partitions
            if load <= cutoffs.get(month, NO_LOAD)
        }
        for partitions in partition_sets
    ]


def _zone_names_checksum(lookup: DataFrame) -> str:
    zone_names = lookup.select("locationid", "zone")
    return f"{zone_names.schema.simpleString()} {zone_names.agg(checksum(zone_names.columns)).first()[0]}"


def _invalidate_gold_layer(lake: Lakehouse) -> None:
    for table in (lake.gold_hourly_revenue, lake.gold_trips, lake.gold_months):
        table.invalidate()


def _require_tables(*tables: Table) -> None:
    for table in tables:
        if not table.exists():
            raise ValueError(
                f"{table.name} is missing: load the zone list, then the first trips, then uploads"
            )


def _require_pickup_in_keys(keys: Sequence[str]) -> None:
    if PICKUP_COL not in keys:
        raise ValueError(
            f"The key must include {PICKUP_COL}, since trips are searched by pickup month"
        )
