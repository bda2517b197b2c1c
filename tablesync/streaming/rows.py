"""Streaming jobs over incoming source rows."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tablesync.distributed.joins import semi_join
from tablesync.fleet import DEFAULT_OPTIONS, Fleet, Options
from tablesync.model import CONTENT_COLUMNS, DATASET_KEY, RECORD_KEY
from tablesync.operators import increments, sessions
from tablesync.operators.records import (
    has_key,
    build_published_index,
    find_unpublished_rows,
)
from tablesync.session import run_concurrently
from tablesync.storage.scratch import materialize
from tablesync.streaming.runner import Stream, union_with_stored


def stream_source_lag(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Maintain each source's latest row version and the tracker's lag behind it in the `marks` table."""
    fleet = Fleet(spark, data_dir, options)
    stream = Stream(fleet, "stream_source_lag")
    lag_table = stream.table("marks")
    tracker_df = fleet.read("change_tracker")

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        lag_df = union_with_stored(
            materialize(increments.compute_source_lag(batch_df, tracker_df)),
            lag_table,
            DATASET_KEY,
        )
        lag_table.upsert(increments.merge_source_lags(lag_df), DATASET_KEY, batch_label)

    return stream.drain(
        fleet.warehouse.stream("source_rows").select(*DATASET_KEY, "xmin"),
        lag_table,
        write_batch,
    )


def stream_row_publication(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Upsert the latest version of each incoming record into the `records` table.

    Rows without a business key cannot be merged and are quarantined in `keyless_rows`.
    """
    fleet = Fleet(spark, data_dir, options)
    stream = Stream(fleet, "stream_row_publication")
    records_table = stream.table("records")
    keyless_table = stream.table("keyless_rows")

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        versions_df = union_with_stored(
            batch_df.filter(has_key()), records_table, RECORD_KEY
        )
        run_concurrently(
            spark,
            lambda: records_table.upsert(
                increments.get_latest_versions(versions_df), RECORD_KEY, batch_label
            ),
            lambda: keyless_table.append(batch_df.filter(~has_key()), batch_label),
        )

    return stream.drain(
        fleet.warehouse.stream("source_rows").select(
            *DATASET_KEY, "xmin", *CONTENT_COLUMNS
        ),
        records_table,
        write_batch,
    )


def stream_unpublished_rows(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Append incoming source rows to `flagged_rows` if their content is missing from the published copy."""
    fleet = Fleet(spark, data_dir, options)
    stream = Stream(fleet, "stream_unpublished_rows")
    flagged_table = stream.table("flagged_rows")
    get_published_index = cache(
        lambda: materialize(build_published_index(fleet.published_rows()))
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        flagged_table.append(
            find_unpublished_rows(batch_df, get_published_index()), batch_label
        )

    return stream.drain(
        fleet.warehouse.stream("source_rows"), flagged_table, write_batch
    )


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Sessionize each dataset's edits into the `sessions` table. A dataset is safest to copy between sessions."""
    fleet = Fleet(spark, data_dir, options)
    stream = Stream(fleet, "stream_edit_sessions")
    buckets_table = stream.table("cells")
    sessions_table = stream.table("sessions")

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        affected_keys_df = materialize(
            buckets_table.upsert(batch_df, sessions.TIME_BUCKET_KEY)
            .select(*DATASET_KEY)
            .distinct()
        )
        sessions_table.replace(
            affected_keys_df,
            sessions.sessionize_buckets(
                semi_join(buckets_table.read(), affected_keys_df, DATASET_KEY)
            ),
            batch_label,
        )

    return stream.drain(
        sessions.bucket_edits(fleet.warehouse.stream("source_rows")),
        sessions_table,
        write_batch,
    )
