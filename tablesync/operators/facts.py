"""Aggregate the raw log of check results into one typed row per dataset and run.

A run's state is the column-wise maximum of its log rows. The maximum is order-independent and idempotent,
so the same aggregation works for a full log and for a stream with late or duplicate rows.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.filters import bloom_prefilter
from tablesync.distributed.joins import last_per_key
from tablesync.functions.clock import floor_timestamp, timestamp_literal
from tablesync.functions.content import content_digest
from tablesync.functions.text import all_matching_labels
from tablesync.model import DATASET_KEY, RUN_KEY

# Sort order of runs within a dataset.
RUN_ORDER = ["checked_at", "run_id"]

OWNER_HOUR_KEY = ["table_owner", "hour_start"]


def _parse_boolean(text: Column) -> Column:
    return F.when(text.isin("true", "false"), text == "true")


def _parse_positive_int(text: Column) -> Column:
    return F.when(text.rlike(r"^(?=0*[1-9])[0-9]{1,18}\z"), text.try_cast("bigint"))


# Maps each fact kind to its output column and parser.
FACT_SPECS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "TABLE_DIFFERENT": ("different", _parse_boolean),
    "XMIN": ("xmin_num", _parse_positive_int),
    "ROW_COUNT": ("row_count", _parse_positive_int),
}
FACT_COLUMNS = [name for name, _ in FACT_SPECS.values()]


def _key_prefix() -> Column:
    """Build the part of a fact key that precedes the fact kind."""
    return F.concat(
        F.lower("table_owner"),
        F.lit("_"),
        F.lower("table_name"),
        F.lit("__"),
        "run_id",
        F.lit("_"),
    )


def to_log_rows(facts: DataFrame, try_number: int, now: datetime) -> DataFrame:
    """Unpivot typed run facts into log rows, one per non-null fact."""
    serialized = facts.select(
        *RUN_KEY,
        *(
            F.col(name).cast("string").alias(kind)
            for kind, (name, _) in FACT_SPECS.items()
        ),
    )
    return (
        serialized.unpivot(RUN_KEY, list(FACT_SPECS), "kind", "fact_value")
        .filter(F.isnotnull("fact_value"))
        .select(
            *RUN_KEY,
            F.lit(try_number).alias("try_number"),
            F.concat(_key_prefix(), "kind").alias("fact_key"),
            "fact_value",
            timestamp_literal(now).alias("pushed_at"),
        )
    )


def _with_fact_kind(log: DataFrame) -> DataFrame:
    """Lowercase the dataset key and extract `kind` from fact keys that match their run's prefix."""
    kind = F.when(
        F.startswith("fact_key", "prefix"), F.substr("fact_key", F.length("prefix") + 1)
    )
    normalized = log.withColumns(
        {**{name: F.lower(name) for name in DATASET_KEY}, "prefix": _key_prefix()}
    )
    return normalized.withColumn("kind", kind).drop("prefix")


def _latest_push_aggs() -> list[Column]:
    push = F.struct("pushed_at", "fact_value")
    return [
        F.max(F.when(F.col("kind") == kind, push)).alias(kind) for kind in FACT_SPECS
    ]


def _with_typed_facts(run_states: DataFrame) -> DataFrame:
    typed_columns = {
        name: parse(F.col(kind)["fact_value"])
        for kind, (name, parse) in FACT_SPECS.items()
    }
    is_complete = F.least(*map(F.isnotnull, FACT_COLUMNS))
    return run_states.withColumns(typed_columns).withColumn("complete", is_complete)


def parse_runs(log: DataFrame) -> DataFrame:
    """Parse each run's three facts from the latest push of each kind. Invalid values become null."""
    run_states = (
        _with_fact_kind(log)
        .groupBy(*RUN_KEY)
        .agg(
            *_latest_push_aggs(),
            F.max("pushed_at").alias("checked_at"),
            F.max("try_number").alias("tries"),
        )
    )
    return _with_typed_facts(run_states).select(
        *RUN_KEY, *FACT_COLUMNS, "complete", "checked_at", "tries"
    )


def get_complete_runs(log: DataFrame) -> DataFrame:
    """Return the runs from `parse_runs` that have all three facts."""
    return parse_runs(log).filter("complete").drop("complete")


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each dataset."""
    return last_per_key(runs, DATASET_KEY, RUN_ORDER)


def bad_facts(log: DataFrame) -> DataFrame:
    """Return log rows whose fact value cannot be parsed."""
    value = F.col("fact_value")
    invalid_flags = [
        F.when(F.col("kind") == kind, parse(value).isNull())
        for kind, (_, parse) in FACT_SPECS.items()
    ]
    return _with_fact_kind(log).filter(F.coalesce(*invalid_flags))


def _find_audit_candidates(pushes: DataFrame) -> DataFrame:
    """Return runs that were retried, are missing a fact or ever pushed an invalid value. No others need auditing.

    Push order is irrelevant here, so only three flags and a number are shuffled per run.
    """
    value = F.col("fact_value")
    valid_flags = [
        F.when(F.col("kind") == kind, parse(value).isNotNull())
        for kind, (_, parse) in FACT_SPECS.items()
    ]
    all_facts_valid = F.least(
        *(F.bool_and(is_valid).eqNullSafe(True) for is_valid in valid_flags)
    )
    needs_audit = ~all_facts_valid | (F.max("try_number") > 1)
    return (
        pushes.groupBy(*RUN_KEY).agg(needs_audit.alias("doubtful")).filter("doubtful")
    )


def find_retried_or_incomplete_runs(log: DataFrame) -> DataFrame:
    """Summarize runs that were retried or are incomplete.

    `broken_tries` counts attempts that did not push all three facts. `unstable_kinds` lists facts
    pushed with different values, which suggests that the source changed between attempts.
    """
    values_by_kind = {
        kind: F.when(F.col("kind") == kind, F.col("fact_value"))
        for kind in sorted(FACT_SPECS)
    }
    pushes = _with_fact_kind(log)
    attempts = (
        bloom_prefilter(pushes, _find_audit_candidates(pushes), RUN_KEY)
        .groupBy(*RUN_KEY, "try_number")
        .agg(
            *_latest_push_aggs(),
            *(
                F.min(value).alias(f"least_{kind}")
                for kind, value in values_by_kind.items()
            ),
            *(
                F.max(value).alias(f"greatest_{kind}")
                for kind, value in values_by_kind.items()
            ),
            F.min("pushed_at").alias("first_pushed"),
            F.max("pushed_at").alias("last_pushed"),
        )
    )
    unstable_kinds = all_matching_labels(
        {
            kind: F.min(f"least_{kind}") != F.max(f"greatest_{kind}")
            for kind in values_by_kind
        }
    )
    run_states = attempts.groupBy(*RUN_KEY).agg(
        *(F.max(kind).alias(kind) for kind in FACT_SPECS),
        F.max("try_number").alias("tries"),
        F.count_if(F.greatest(*(F.isnull(kind) for kind in FACT_SPECS))).alias(
            "broken_tries"
        ),
        unstable_kinds.alias("unstable_kinds"),
        F.min("first_pushed").alias("first_pushed"),
        F.max("last_pushed").alias("last_pushed"),
    )
    return (
        _with_typed_facts(run_states)
        .filter(~F.col("complete") | (F.col("tries") > 1))
        .select(
            *RUN_KEY,
            "tries",
            "complete",
            "broken_tries",
            "unstable_kinds",
            "first_pushed",
            "last_pushed",
        )
    )


def deduplicate_pushes(log: DataFrame) -> DataFrame:
    """Deduplicate a stream of log rows, setting `is_new` on those first seen in the current batch.

    Unlike `dropDuplicates`, an aggregation merges duplicates before the shuffle, so a heavily duplicated
    row does not cause task skew. The state stores a digest of each row instead of its long strings.
    """
    reports_change = F.col("fact_key").endswith("_TABLE_DIFFERENT") & F.col(
        "fact_value"
    ).eqNullSafe("true")
    # In a stream this is the micro-batch timestamp, which Spark records and reuses on replay.
    timestamped = log.withColumn("batch", F.current_timestamp())
    return timestamped.groupBy(
        content_digest(log.schema, log.columns).alias("digest"),
        "table_owner",
        "pushed_at",
        (F.col("try_number") > 1).alias("is_retry"),
        reports_change.alias("reports_change"),
    ).agg((F.min("batch") == F.max("batch")).alias("is_new"))


def count_hourly_activity(pushes: DataFrame) -> DataFrame:
    """Count new pushes from `deduplicate_pushes` per owner and UTC hour."""
    return (
        pushes.filter("is_new")
        .withColumn(
            "hour_start", floor_timestamp(F.col("pushed_at"), timedelta(hours=1))
        )
        .groupBy(*OWNER_HOUR_KEY)
        .agg(
            F.count("*").alias("pushes"),
            F.count_if("is_retry").alias("retry_pushes"),
            F.count_if("reports_change").alias("change_pushes"),
            F.max("pushed_at").alias("last_pushed"),
        )
    )


def merge_hourly_activity(hourly_counts: DataFrame) -> DataFrame:
    """Merge `count_hourly_activity` results computed over disjoint sets of pushes."""
    agg_funcs = {
        "pushes": F.sum,
        "retry_pushes": F.sum,
        "change_pushes": F.sum,
        "last_pushed": F.max,
    }
    return hourly_counts.groupBy(*OWNER_HOUR_KEY).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
