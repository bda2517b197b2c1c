"""Compare source and published rows by business key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.distributed.filters import approx_semi_join, split_by_bloom_filter
from tablesync.distributed.joins import lookup_join
from tablesync.distributed.sizing import fits_broadcast
from tablesync.functions.content import value_token
from tablesync.functions.json_values import same_json_value
from tablesync.functions.text import all_matching_labels, first_matching_label
from tablesync.model import ATTRIBUTE_COLUMNS, DATASET_KEY, RECORD_KEY
from tablesync.operators.sides import (
    count_occurrences,
    side_count_aggs,
    on_source,
    on_viewer,
    with_digest,
)
from tablesync.storage.scratch import materialize

# Target rows per task for ID checks. Tasks are only balanced if each one holds many datasets.
ROWS_PER_TASK = 50_000
LARGE_DATASET_ROWS = ROWS_PER_TASK // 20


def has_key() -> Column:
    """Return a predicate matching rows with a non-null business key."""
    return F.col("record_id").isNotNull()


def _classify_keys(digest_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    in_source = F.col("source_count") > 0
    in_viewer = F.col("viewer_count") > 0
    num_source_digests = F.count_if(in_source)
    num_viewer_digests = F.count_if(in_viewer)
    change_kind = first_matching_label(
        {
            "insert": num_viewer_digests == 0,
            "delete": num_source_digests == 0,
            "update": (num_source_digests == 1) & (num_viewer_digests == 1),
        },
        otherwise="conflict",
    )
    return (
        digest_counts.groupBy(*RECORD_KEY)
        .agg(
            F.when(F.bool_or(in_source != in_viewer), change_kind).alias("change_kind"),
            *extra_aggs,
        )
        .filter(F.col("change_kind").isNotNull())
    )


def changed_keys(sides: DataFrame) -> DataFrame:
    """Return the keys whose set of content digests differs between the sides, with their `change_kind`.

    An `update` has one distinct digest on each side. With more, pairing old and new rows is ambiguous: a `conflict`.
    Digests are shuffled instead of full rows.
    """
    return _classify_keys(
        count_occurrences(with_digest(sides.filter(has_key())), [*RECORD_KEY, "digest"])
    )


def get_updated_records(
    sides: DataFrame, keys: DataFrame | None = None, verbatim: Sequence[str] = ()
) -> DataFrame:
    """Return the `new` and `old` values and the `changed` columns of each update in the materialized `changed_keys`.

    Only rows with updated keys are shuffled. Their values are encoded as tokens of at most 32 bytes that preserve
    equality and nulls. Columns in `verbatim` keep their original values.
    """
    updated_keys = (materialize(changed_keys(sides)) if keys is None else keys).filter(
        F.col("change_kind") == "update"
    )
    tokens = {
        name: value_token(F.col(name), sides.schema[name].dataType)
        for name in set(ATTRIBUTE_COLUMNS) - set(verbatim)
    }
    candidate_rows = approx_semi_join(
        sides.filter(has_key()), updated_keys, RECORD_KEY
    ).withColumns(tokens)
    new, old = (
        F.any_value(on_side(F.struct(*ATTRIBUTE_COLUMNS)), True)
        for on_side in (on_source, on_viewer)
    )
    changed_cols = all_matching_labels(
        {
            name: ~F.equal_null(f"new.{name}", f"old.{name}")
            for name in ATTRIBUTE_COLUMNS
        }
    )
    record_pairs = candidate_rows.groupBy(*RECORD_KEY).agg(
        new.alias("new"), old.alias("old")
    )
    return record_pairs.join(updated_keys, RECORD_KEY, "semi").withColumn(
        "changed", changed_cols
    )


def change_feed(sides: DataFrame) -> DataFrame:
    """Return all changed keys. For updates, `changed_columns` lists the modified columns in schema order."""
    keys = materialize(changed_keys(sides))
    updates = get_updated_records(sides, keys).select(
        *RECORD_KEY,
        F.lit("update").alias("change_kind"),
        F.array_join("changed", ",").alias("changed_columns"),
    )
    return updates.unionByName(
        keys.filter(F.col("change_kind") != "update"), allowMissingColumns=True
    )


def count_changes_by_column(updates: DataFrame) -> DataFrame:
    """Count updates per dataset and column, with separate counts for null transitions and single-column updates."""
    col_index = (
        F.array_position(F.lit(ATTRIBUTE_COLUMNS), F.col("column_name")) - 1
    ).cast("int")
    null_flags = {
        f"{side}_nulls": F.array(
            *(F.isnull(f"{side}.{name}") for name in ATTRIBUTE_COLUMNS)
        )
        for side in ("new", "old")
    }
    return (
        updates.withColumns(null_flags)
        .withColumn("column_name", F.explode("changed"))
        .groupBy(*DATASET_KEY, "column_name")
        .agg(
            F.count("*").alias("changed"),
            F.count_if(F.get("new_nulls", col_index)).alias("became_null"),
            F.count_if(F.get("old_nulls", col_index)).alias("was_null"),
            F.count_if(F.size("changed") == 1).alias("changed_alone"),
        )
    )


def classify_json_changes(updates: DataFrame, column: str = "attrs") -> DataFrame:
    """Classify updates to a verbatim JSON `column`, distinguishing value changes from formatting-only changes."""
    new = F.col(f"new.{column}")
    old = F.col(f"old.{column}")
    is_same_value = F.col("same_value")
    change_kind = first_matching_label(
        {
            "null_change": new.isNull() | old.isNull(),
            "invalid": is_same_value.isNull(),
            "format_only": is_same_value,
        },
        otherwise="value_change",
    )
    return (
        updates.filter(~new.eqNullSafe(old))
        .withColumn("same_value", same_json_value(new, old))
        .select(
            *RECORD_KEY,
            change_kind.alias("kind"),
            (is_same_value.eqNullSafe(True) & (F.size("changed") == 1)).alias(
                "false_alarm"
            ),
        )
    )


def sample_changes(keys: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a stratified sample of up to `size` keys per dataset and change kind, with sampling weights.

    Keys are ranked by hash, so the sample does not depend on row order. Spark keeps only the top
    `size` keys per stratum in each task before the shuffle.
    """
    stratum_key = [*DATASET_KEY, "change_kind"]
    hash_window = Window.partitionBy(*stratum_key).orderBy(
        F.xxhash64(F.lit(seed), *RECORD_KEY), "record_id"
    )
    sampled_keys = keys.withColumn(
        "sample_no", F.row_number().over(hash_window)
    ).filter(F.col("sample_no") <= size)
    stratum_sizes = keys.groupBy(*stratum_key).agg(F.count("*").alias("population"))
    weight = F.col("population") / F.least("population", F.lit(size))
    return sampled_keys.join(stratum_sizes, stratum_key).select(
        *stratum_key, "sample_no", "record_id", "population", weight.alias("weight")
    )


def _count_ids(sides: DataFrame, by_key: Column) -> DataFrame:
    """Count rows per `id`: both sides by record_id where `by_key` is true, otherwise source rows by objectid."""
    is_key = F.col("is_key")
    objectid = F.col("objectid")
    has_complete_key = F.least(*map(F.isnotnull, RECORD_KEY))
    source_objectid, viewer_objectid = (
        F.max(on_side(F.when(is_key, objectid))) for on_side in (on_source, on_viewer)
    )
    return (
        sides.withColumn("is_key", by_key)
        .filter(F.when(is_key, has_complete_key).otherwise(F.col("in_source")))
        .groupBy(
            *DATASET_KEY,
            "is_key",
            F.when(is_key, F.col("record_id")).otherwise(objectid).alias("id"),
        )
        .agg(*side_count_aggs(), (source_objectid != viewer_objectid).alias("moved"))
    )


def _rowid_aggs() -> list[Column]:
    is_rowid = ~F.col("is_key") & F.isnotnull("id")
    row_count = F.col("source_count")
    return [
        F.sum(F.when(F.isnull("id"), row_count).otherwise(0)).alias("null_ids"),
        F.count_if(is_rowid & (row_count > 1)).alias("repeated_ids"),
        F.count_if(is_rowid).alias("ids"),
    ]


def _renumbering_aggs() -> list[Column]:
    is_renumbered = F.when(
        (F.col("source_count") == 1) & (F.col("viewer_count") == 1), F.col("moved")
    )
    return [
        F.count(is_renumbered).alias("paired"),
        F.count_if(is_renumbered).alias("renumbered"),
    ]


def check_rowid_integrity(sides: DataFrame) -> DataFrame:
    """Check that each source's objectid is non-null and unique, and count rows renumbered in the published copy.

    A small dataset is shuffled once, to one task that runs both checks. A large one is shuffled by ID for each check.
    """
    dataset_sizes = materialize(sides.groupBy(*DATASET_KEY).count())
    is_large = F.col("count") > LARGE_DATASET_ROWS
    large_dataset_rows, small_dataset_rows = split_by_bloom_filter(
        sides, dataset_sizes.filter(is_large), DATASET_KEY
    )

    small_row_count = (
        dataset_sizes.filter(~is_large).agg(F.sum("count")).first()[0] or 0
    )
    repartitioned = small_dataset_rows.repartition(
        small_row_count // ROWS_PER_TASK + 1, *DATASET_KEY
    )
    by_key_flags = F.explode(F.lit([False, True]))
    small_stats = (
        _count_ids(repartitioned, by_key_flags)
        .groupBy(*DATASET_KEY)
        .agg(*_rowid_aggs(), *_renumbering_aggs())
    )

    rowid_stats = (
        _count_ids(large_dataset_rows, F.lit(False))
        .groupBy(*DATASET_KEY)
        .agg(*_rowid_aggs())
    )
    renumbering_stats = (
        _count_ids(large_dataset_rows, F.lit(True))
        .groupBy(*DATASET_KEY)
        .agg(*_renumbering_aggs())
    )
    large_stats = rowid_stats.join(renumbering_stats, DATASET_KEY, "left").fillna(
        0, ["paired", "renumbered"]
    )

    is_valid = F.col("null_ids") + F.col("repeated_ids") == 0
    return (
        small_stats.unionByName(large_stats)
        .filter(F.col("ids") > 0)
        .select(
            *DATASET_KEY,
            "null_ids",
            "repeated_ids",
            is_valid.alias("sound"),
            "paired",
            "renumbered",
        )
    )


def build_published_index(published: DataFrame) -> DataFrame:
    """Return the distinct key and content digest pairs of the published rows."""
    return with_digest(published).select(*RECORD_KEY, "digest").distinct()


def find_unpublished_rows(source: DataFrame, published_index: DataFrame) -> DataFrame:
    """Return source rows whose content is not in the `build_published_index` result, labeled `keyless`, `edited` or `new`."""
    source_digests = with_digest(source).select(
        *RECORD_KEY, "xmin", "objectid", "digest"
    )
    if not fits_broadcast(published_index):
        # Without a broadcast the join reads its input twice, and recomputing digests costs more than storing them.
        source_digests = materialize(source_digests)
    unmatched = materialize(
        lookup_join(source_digests, published_index, [*RECORD_KEY, "digest"], "anti")
    )
    published_keys = (
        published_index.filter(has_key())
        .select(*RECORD_KEY, F.lit(True).alias("known"))
        .distinct()
    )
    change_kind = first_matching_label(
        {"keyless": ~has_key(), "edited": F.col("known")}, otherwise="new"
    )
    return lookup_join(unmatched, published_keys, RECORD_KEY, "left").select(
        *DATASET_KEY, "xmin", "objectid", "record_id", change_kind.alias("kind")
    )
