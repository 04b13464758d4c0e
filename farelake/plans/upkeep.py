"""Table maintenance: small-file compaction and upload rollback."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.money import rounded_money_sum
from farelake.operators.joins import skew_join
from farelake.plans import loads
from farelake.schemas import MERGE_KEY
from farelake.session import Scratch, run_concurrently
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.months import MONTH_COL, repartition_by_month, filter_months
from farelake.sources.tables import LOAD_COL, NO_LOAD, Source, Table


def compact_trips(lake: Lakehouse, crowded_only: bool = False) -> None:
    """Compact each month's files in bronze, silver and gold. The data is unchanged, even if the run is interrupted.

    Loads not yet consumed by a downstream table are kept separate. `crowded_only` is cheap enough for every upload.
    """

    def get_min_consumed_load(*downstream: Table) -> int | None:
        return min(
            (
                table.fact("last_load", NO_LOAD)
                for table in downstream
                if not table.needs_rebuild()
            ),
            default=None,
        )

    max_loads = {
        lake.bronze_trips: get_min_consumed_load(lake.silver_trips),
        lake.silver_trips: get_min_consumed_load(
            lake.gold_trips, lake.gold_hourly_revenue, lake.gold_months
        ),
        lake.gold_trips: None,
    }
    run_concurrently(
        lake.spark,
        *(
            partial(table.compact, max_load, crowded_only)
            for table, max_load in max_loads.items()
        ),
    )


def roll_back_upload(
    lake: Lakehouse,
    upload_no: int,
    uploads: Source,
    merge_keys: Sequence[str] = MERGE_KEY,
) -> None:
    """Roll back upload `upload_no` in all layers, as if it had never been ingested. This is idempotent.

    Bronze does not retain rows skipped by the merge, so `uploads` must contain the later uploads, with `upload_no`
    on every row. Each key inserted by the rolled-back upload is backfilled from the earliest later upload that has
    it. Only the months of those keys are rewritten, excluding earlier loads unless they were compacted
    together with this upload. `merge_keys` must be the columns the uploads were merged on.
    """
    bronze = lake.bronze_trips
    if "upload_no" not in bronze.read().columns:
        raise ValueError(
            "No upload came with an upload_no, so bronze cannot tell which rows to withdraw"
        )
    rolled_back_uploads = sorted({*bronze.fact("withdrawn", ()), upload_no})
    bronze.note_facts(withdrawn=rolled_back_uploads)
    is_target_upload = F.col("upload_no").eqNullSafe(upload_no)
    rows_to_delete = bronze.read().filter(is_target_upload)
    if (
        partitions := rows_to_delete.selectExpr(LOAD_COL, f"string({MONTH_COL})")
        .distinct()
        .collect()
    ):
        months = {month for _, month in partitions}
        later_uploads = filter_months(loads.prepare_bronze_rows(lake, uploads), months)
        later_uploads = later_uploads.filter(
            (F.col("upload_no") > upload_no)
            & ~F.col("upload_no").isin(rolled_back_uploads)
        )
        with Scratch(lake.spark) as scratch:
            deleted_keys = scratch.store(
                rows_to_delete.groupBy(*merge_keys).agg(F.min(LOAD_COL).alias(LOAD_COL))
            )
            candidates = scratch.store(
                skew_join(later_uploads, deleted_keys, merge_keys, nulls_match=True)
            )
            earliest_per_key = candidates.groupBy(*merge_keys).agg(
                F.min("upload_no").alias("upload_no")
            )
            backfill_rows = skew_join(
                candidates,
                earliest_per_key,
                [*merge_keys, "upload_no"],
                "left_semi",
                nulls_match=True,
            )
            retained_rows = bronze.read_partitions(partitions).filter(~is_target_upload)
            loads.invalidate_months(
                lake.silver_trips,
                months,
                since=min(load_no for load_no, _ in partitions),
            )
            partition_rows = retained_rows.union(
                repartition_by_month(backfill_rows).to(retained_rows.schema)
            )
            bronze.replace_partitions(partitions, partition_rows)
    loads.merge_into_silver(lake)
    loads.update_gold_layer(lake)


def monthly_control_totals(lake: Lakehouse) -> DataFrame:
    """Return the `row_count`, `fare_total` and number of `files` per month for bronze, silver and gold."""
    # Each file holds a single month, so counting rows with row_index 0 counts files without comparing every row's path.
    layer_dfs = (
        getattr(lake, name)
        .read()
        .select(
            F.lit(name).alias("table_name"),
            MONTH_COL,
            "fare_amount",
            "_metadata.row_index",
        )
        for name in ("bronze_trips", "silver_trips", "gold_trips")
    )
    return (
        reduce(DataFrame.union, layer_dfs)
        .groupBy("table_name", MONTH_COL)
        .agg(
            F.count("*").alias("row_count"),
            rounded_money_sum("fare_amount").alias("fare_total"),
            F.count_if(F.col("row_index") == 0).alias("files"),
        )
    )
