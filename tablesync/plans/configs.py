"""Jobs that load and validate the fleet's config files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.fleet import DEFAULT_OPTIONS, Fleet, Options
from tablesync.model import DATASET_KEY
from tablesync.operators.configs import (
    find_config_conflicts,
    with_dataset_tags,
    count_key_usage,
    rejected_configs,
)
from tablesync.storage.scratch import materialize


def config_load(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each config file's load outcome, which determines whether its dataset is published.

    Empty and invalid files do not fail the job. They are written to `rejected_configs` with the reason.
    """
    fleet = Fleet(spark, data_dir, options)
    configs = materialize(fleet.configs().drop("entries"))
    fleet.save("rejected_configs", rejected_configs(configs))
    return configs.select("file_path", "outcome", *DATASET_KEY)


def dataset_settings(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Derive each enabled dataset's job name, schemas, shares, limits and flags, and write `work_list`.

    Later jobs with the same output directory read that table instead of parsing the configs, until a config changes.
    """
    fleet = Fleet(spark, data_dir, options)
    return fleet.save_work_list().select(
        *DATASET_KEY,
        "file_path",
        "job_id",
        "shares",
        "viewer_schema",
        "check_schema",
        "timeout_minutes",
        "threshold_pct",
        "portal_name",
        "to_portal",
        "force_registered",
        "skip_optional",
    )


def job_definitions(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each dataset's scheduler job definition: name, schedule, timeouts and tags."""
    fleet = Fleet(spark, data_dir, options)
    configs = materialize(fleet.configs())
    return (
        fleet.work_list(configs)
        .join(with_dataset_tags(configs), DATASET_KEY)
        .select(
            *DATASET_KEY,
            "job_id",
            "schedule",
            "timeout_minutes",
            "run_timeout_seconds",
            "tags",
        )
    )


def config_tags(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List each dataset's tags in order, for browsing and filtering the fleet."""
    fleet = Fleet(spark, data_dir, options)
    return (
        fleet.narrowed(with_dataset_tags(fleet.configs()))
        .select(*DATASET_KEY, F.posexplode("tags").alias("tag_no", "tag"))
        .withColumn("tag_no", F.col("tag_no") + 1)
    )


def config_key_census(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count the usage of each config key and flag rare keys as possible typos."""
    return count_key_usage(Fleet(spark, data_dir, options).configs())


def config_conflicts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find enabled configs that would overwrite each other's source table, job or viewer table."""
    return find_config_conflicts(Fleet(spark, data_dir, options).configs())
