"""Jobs that compute exact diffs between sources and their published copies, including unconfigured datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.distributed.filters import bloom_semi_join
from tablesync.fleet import DEFAULT_OPTIONS, Fleet, Options
from tablesync.model import DATASET_KEY
from tablesync.operators import diffs, key_ranges, records
from tablesync.operators.families import find_families
from tablesync.operators.profiles import profile_columns
from tablesync.operators.sides import with_digest
from tablesync.storage.scratch import materialize

SAMPLE_SIZE = 5
SAMPLE_SEED = 1


def changed_rows(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the row contents found only in a dataset's source or only in its published copy."""
    return diffs.find_unmatched_contents(Fleet(spark, data_dir, options).sides())


def multiset_diff(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count each dataset's added and removed rows, including the duplicates that the check job ignores."""
    return diffs.count_content_diffs(
        with_digest(Fleet(spark, data_dir, options).sides())
    )


def keyed_changes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write the inserts, updates, deletes and conflicts by business key to `change_feed`.

    Rows without a key cannot be matched and are written to `keyless_rows` instead.
    """
    fleet = Fleet(spark, data_dir, options)
    sides = fleet.sides()
    feed, _ = fleet.save_all(
        change_feed=records.change_feed(sides),
        keyless_rows=sides.filter(~records.has_key()),
    )
    return feed


def column_change_counts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count updates per dataset and column, including how many populate or clear the value."""
    return records.count_changes_by_column(
        records.get_updated_records(Fleet(spark, data_dir, options).sides())
    )


def json_format_changes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Classify changes to the JSON column as semantic or formatting-only, since string comparison reports both."""
    return records.classify_json_changes(
        records.get_updated_records(
            Fleet(spark, data_dir, options).sides(), verbatim=["attrs"]
        )
    )


def review_sample(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Draw a deterministic sample of five changed records per dataset and change type for data steward review."""
    changed_keys = materialize(
        records.changed_keys(Fleet(spark, data_dir, options).sides())
    )
    return records.sample_changes(changed_keys, SAMPLE_SIZE, SAMPLE_SEED)


def double_load_check(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report whether each source grew because of a duplicate load."""
    fleet = Fleet(spark, data_dir, options)
    return diffs.detect_duplicate_loads(fleet.source_rows(), fleet.published_rows())


def partial_load_gaps(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find ranges of published IDs that are missing from the source, for example after an interrupted load."""
    return key_ranges.find_missing_id_ranges(Fleet(spark, data_dir, options).sides())


def diff_range_narrowing(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Narrow each dataset's differences to small ID ranges, so that only those ranges need to be recopied."""
    return key_ranges.find_differing_ranges(Fleet(spark, data_dir, options).sides())


def _published_version(fleet: Fleet) -> int:
    """Return the published store's version, or 1 if it does not exist yet, since both states match `viewer_rows`."""
    return max(1, fleet.table("published").version())


def table_fingerprints(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write source and published `fingerprints`, so that `fingerprint_changes` only needs to scan the sources."""
    fleet = Fleet(spark, data_dir, options)
    version = _published_version(fleet)
    return diffs.compare_fingerprints(
        fleet.save(
            "fingerprints", diffs.compute_fingerprints(fleet.sides()), str(version)
        )
    )


def fingerprint_changes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Detect changed sources by comparing them with the stored `fingerprints` of their published copies.

    The fingerprints are labeled with the store version they describe. They are refreshed incrementally,
    reading only the copies published since that version.
    """
    fleet = Fleet(spark, data_dir, options)
    table = fleet.table("fingerprints")
    version = _published_version(fleet)
    if table.has_applied(str(version)):
        return diffs.detect_fingerprint_changes(
            fleet.narrowed(table.read()), fleet.source_rows()
        )

    published = fleet.published_rows().withColumn("in_source", F.lit(False))
    changed_keys = (
        fleet.table("published").touched_since(int(table.label()), DATASET_KEY)
        if table.label()
        else None
    )
    if changed_keys is None:
        fingerprints = diffs.compute_fingerprints(published)
    else:
        changed_keys = materialize(changed_keys)
        unchanged = fleet.narrowed(table.read()).join(changed_keys, DATASET_KEY, "anti")
        fingerprints = diffs.compute_fingerprints(
            bloom_semi_join(published, changed_keys, DATASET_KEY)
        ).unionByName(unchanged)
    return diffs.detect_fingerprint_changes(
        fleet.save("fingerprints", fingerprints, str(version)), fleet.source_rows()
    )


def column_profile_drift(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare each column's null and distinct counts between source and published data, and flag drift in nulls."""
    return profile_columns(Fleet(spark, data_dir, options).sides())


def rowid_integrity(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Check that each source's objectid is a valid row ID, and measure how far the published copy diverges from it."""
    return records.check_rowid_integrity(Fleet(spark, data_dir, options).sides())


def copy_families(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Cluster near-duplicate source tables, so that their shared records are published only once."""
    return find_families(Fleet(spark, data_dir, options).source_rows())
