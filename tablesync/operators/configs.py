"""Parse config files into the work list of datasets to publish, with their targets and share privileges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.joins import first_per_key
from tablesync.distributed.sizing import repartition_for_parsing
from tablesync.functions.text import (
    all_matching_labels,
    comma_list,
    qualified_name,
    first_matching_label,
    remove_viewer_prefix,
)
from tablesync.functions.yaml_entries import yaml_entries
from tablesync.model import DATASET_KEY, VIEWER_PREFIX
from tablesync.storage.scratch import materialize

CONFIG_PATH_PATTERN = r"^[^/]+/[^/]*\.ya?ml\z"
DEFAULT_TIMEOUT_MINUTES = 50
RARE_KEY_PCT = 2

REJECTED_OUTCOMES = ["empty", "invalid"]
TEXT_KEYS = [
    "share_privileges",
    "override_viewer_account",
    "oracle_account_name",
    "ago_alternate_upload_name",
    "index_fields",
]

# Maps each config key to the tag added when it is set.
FLAG_TAGS = {
    "dbt_project_source_tests": "dbt",
    "dbt_projects": "dbt",
    "large_dataset": "large_dataset",
    "managed_share": "managed_share",
    "migrated": "migrated",
    "opendata_ago_refresh": "opendata_ago_refresh",
    "opendata_s3_upload": "opendata_s3_upload",
    "primary_keys": "primary_key",
    "reproject_viewer_to_srid": "reproject_srid",
    "track_history": "track_history",
    "upload_to_ago": "ago",
    "upload_to_carto": "carto",
}
# Maps each tag to the ago_access values that produce it.
ACCESS_TAGS = {
    "ago_public_access": ["public"],
    "ago_enterprise_access": ["enterprise", "citywide"],
}


def _key_position(key: str) -> Column:
    return F.expr(f"entries.{key}.position")


def _is_set(key: str) -> Column:
    return F.expr(f"entries.{key}.is_set IS TRUE")


def _has_wrong_type(expected_type: str, key: str) -> Column:
    return F.expr(f"entries.{key}.is_set AND entries.{key}.{expected_type} IS NULL")


def _get_text(key: str) -> Column:
    return F.expr(f"if(entries.{key}.is_set, entries.{key}.text, NULL)")


def _get_integer(key: str) -> Column:
    return F.coalesce(
        _get_text(key), F.expr(f"nullif(entries.{key}.integer, '0')")
    ).try_cast("bigint")


def _get_timeout_seconds(key: str) -> Column:
    """Read a timeout, rounding fractions up so that it is never shorter than configured."""
    seconds = F.coalesce(
        _get_text(key).try_cast("double"), F.expr(f"nullif(entries.{key}.real, 0)")
    )
    return F.coalesce(
        _get_integer(key),
        F.when(seconds.try_cast("bigint").isNotNull(), F.ceil(seconds)),
    )


def _is_migrated() -> Column:
    """Treat an account as migrated unless its config says otherwise."""
    return F.expr("(entries.migrated.is_null OR entries.migrated.is_set) IS NOT FALSE")


def table_name_from_path(file_path: Column) -> Column:
    """Return the table name for a config path, or null if the path is not `<department>/<table>.yml`."""
    stem = F.substring_index(F.substring_index(file_path, "/", -1), ".", 1)
    return F.when(file_path.rlike(CONFIG_PATH_PATTERN), F.lower(stem))


def _validation_error() -> Column:
    threshold_key = "rowcount_difference_threshold"
    timeout_key = "execution_timeout"
    timeout_is_digits = _get_text(timeout_key).rlike(r"^[0-9]+\z").eqNullSafe(True)
    return first_matching_label(
        {
            "account_name must be non-empty text": _get_text("account_name").isNull(),
            **{
                f"{key} must be text": _has_wrong_type("text", key) for key in TEXT_KEYS
            },
            f"{threshold_key} must be an integer": _has_wrong_type(
                "integer", threshold_key
            ),
            f"{timeout_key} must be a number of minutes": _has_wrong_type(
                "integer", timeout_key
            )
            & ~timeout_is_digits,
        }
    )


def parse_configs(files: DataFrame) -> DataFrame:
    """Parse and validate config files from the `file_path` and `body` columns.

    Each file gets an `outcome`, plus a `reason` if it is empty or invalid. `table_name` is derived from
    the file name, regardless of the body. `entries` holds the parsed settings.
    """
    table_name = table_name_from_path(F.col("file_path"))
    document = yaml_entries(F.when(table_name.isNotNull(), F.col("body")))
    parsed = (
        repartition_for_parsing(files)
        .select("file_path", table_name.alias("table_name"), document.alias("document"))
        .select("file_path", "table_name", "document.*")
        .withColumn(
            "reason",
            F.when(
                F.col("table_name").isNotNull(),
                F.coalesce("problem", _validation_error()),
            ),
        )
    )
    status = _get_text("status")
    outcome = first_matching_label(
        {
            "ignored": F.col("table_name").isNull(),
            "empty": F.col("is_empty"),
            "invalid": F.col("reason").isNotNull(),
            "disabled": status == "disabled",
            "needs_review": status == "needs_review",
            "view": _is_set("is_view") | _is_set("view_name"),
            "enabled": status == "enabled",
        },
        otherwise="other_status",
    )
    table_owner = F.when(F.col("reason").isNull(), _get_text("account_name"))
    return parsed.select(
        "file_path",
        outcome.alias("outcome"),
        table_owner.alias("table_owner"),
        "table_name",
        "reason",
        "entries",
    )


def rejected_configs(configs: DataFrame) -> DataFrame:
    """Return empty or invalid config files with their rejection reasons."""
    return configs.filter(F.col("outcome").isin(REJECTED_OUTCOMES)).select(
        "file_path", "outcome", "reason"
    )


def _share_privileges() -> Column:
    explicit_shares = F.coalesce(comma_list(_get_text("share_privileges")), F.array())
    implicit_shares = all_matching_labels(
        {"ago": _is_set("upload_to_ago"), "carto": _is_set("upload_to_carto")}
    )
    return F.nullif(
        F.array_join(F.concat(explicit_shares, implicit_shares), ","), F.lit("")
    )


def _enabled_settings(configs: DataFrame) -> DataFrame:
    """Derive settings for every enabled file, without deduplicating by dataset."""
    owner = F.col("table_owner")
    account = F.when(_is_migrated(), owner).otherwise(
        F.coalesce(_get_text("oracle_account_name"), F.lit(""))
    )
    viewer_base_name = F.coalesce(
        remove_viewer_prefix(_get_text("override_viewer_account")), owner
    )
    settings = {
        "job_id": F.lower(F.concat(account, F.lit("__"), "table_name")),
        "shares": _share_privileges(),
        "viewer_schema": F.concat(F.lit(VIEWER_PREFIX), viewer_base_name),
        "timeout_minutes": F.coalesce(
            _get_integer("execution_timeout"), F.lit(DEFAULT_TIMEOUT_MINUTES)
        ),
        "threshold_pct": _get_integer("rowcount_difference_threshold"),
        "portal_name": F.coalesce(_get_text("ago_alternate_upload_name"), "table_name"),
        "to_portal": _is_set("upload_to_ago"),
        "force_registered": _is_set("force_viewer_registered"),
        "skip_optional": _is_set("skip_optional_tasks"),
        "portal_access": _get_text("ago_access"),
        "index_fields": _get_text("index_fields"),
        "track_history": _is_set("track_history"),
        "schedule": _get_text("schedule_interval"),
        "run_timeout_seconds": _get_timeout_seconds("dagrun_timeout"),
        "open_data": _is_set("opendata_s3_upload"),
    }
    # Unshared tables and tables with department-managed ETL are checked against themselves.
    is_self_checked = F.col("shares").isNull() | _is_set("dept_managed_etl")
    check_schema = F.when(is_self_checked, owner).otherwise(F.col("viewer_schema"))
    return (
        configs.filter(F.col("outcome") == "enabled")
        .withColumns(settings)
        .select(
            *DATASET_KEY, "file_path", *settings, check_schema.alias("check_schema")
        )
    )


def work_list(configs: DataFrame) -> DataFrame:
    """Return one row of settings per enabled dataset, deduplicated by keeping the first file in path order."""
    return first_per_key(_enabled_settings(configs), DATASET_KEY, ["file_path"])


def with_dataset_tags(configs: DataFrame) -> DataFrame:
    """Return `tags` for each enabled dataset: the owner, followed by the tags for its config keys in file order."""
    tags = {
        key: F.when(_is_set(key), F.array(F.lit(tag))) for key, tag in FLAG_TAGS.items()
    }
    tags["ago_access"] = all_matching_labels(
        {
            tag: _get_text("ago_access").isin(values)
            for tag, values in ACCESS_TAGS.items()
        }
    )
    positions = {key: _key_position(key) for key in tags}

    # These two keys apply even when absent from the file, in which case they sort last, in this order.
    implicit_tags = {
        "migrated": F.when(_is_migrated(), F.array(F.lit(FLAG_TAGS["migrated"]))),
        "share_privileges": F.transform(
            F.split(_share_privileges(), ","),
            lambda share: F.concat(F.lit("share_to_"), share),
        ),
    }
    for position, (key, value) in enumerate(
        implicit_tags.items(), start=2**31 - len(implicit_tags)
    ):
        tags[key] = value
        positions[key] = F.coalesce(_key_position(key), F.lit(position))

    tag_entries = F.array(
        *(
            F.struct(positions[key].alias("position"), tags[key].alias("tags"))
            for key in tags
        )
    )
    sorted_tags = F.flatten(F.array_compact(F.sort_array(tag_entries)["tags"]))
    tagged = configs.filter(F.col("outcome") == "enabled").select(
        *DATASET_KEY,
        "file_path",
        F.concat(F.array("table_owner"), sorted_tags).alias("tags"),
    )
    return first_per_key(tagged, DATASET_KEY, ["file_path"]).drop("file_path")


def count_key_usage(configs: DataFrame) -> DataFrame:
    """Count usage of each top-level key across valid files. Rare keys are often typos."""
    key_usage = materialize(
        configs.filter(F.col("table_owner").isNotNull())
        .select(
            "file_path",
            "outcome",
            "table_owner",
            F.explode("entries").alias("config_key", "entry"),
        )
        .groupBy("config_key")
        .agg(
            F.count("*").alias("files"),
            F.count_if("entry.is_set").alias("files_set"),
            F.count_if(F.col("outcome") == "enabled").alias("files_enabled"),
            F.count_distinct("table_owner").alias("owners"),
            F.min("file_path").alias("first_path"),
        )
    )
    # Every valid file has account_name, so the highest key count equals the number of valid files.
    valid_file_count = key_usage.agg(F.max("files")).scalar()
    return key_usage.withColumn(
        "rare", F.col("files") * 100 < valid_file_count * RARE_KEY_PCT
    )


def find_config_conflicts(configs: DataFrame) -> DataFrame:
    """Find source tables, job names and viewer tables used by more than one enabled file."""
    identifiers = _enabled_settings(configs).select(
        "file_path",
        qualified_name(*DATASET_KEY).alias("source"),
        F.col("job_id").alias("job"),
        qualified_name("viewer_schema", "table_name").alias("target"),
    )
    return (
        identifiers.unpivot("file_path", ["source", "job", "target"], "kind", "claim")
        .groupBy("kind", "claim")
        .agg(
            F.count("*").alias("files"),
            F.sort_array(F.collect_list("file_path")).alias("file_paths"),
        )
        .filter(F.col("files") > 1)
    )
