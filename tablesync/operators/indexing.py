"""Index fields. Parquet has no indexes, but skips whatever its statistics rule out if rows are sorted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.joins import lookup_join
from tablesync.functions.content import value_token
from tablesync.functions.text import comma_list
from tablesync.model import CONTENT_COLUMNS, DATASET_KEY, GEOMETRY_COLUMN

INDEXABLE_COLUMNS = [
    name for name in CONTENT_COLUMNS if name not in ("keywords", GEOMETRY_COLUMN)
]

# Smaller row groups and pages give the statistics of sorted rows more to skip.
LOOKUP_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "100000",
    "parquet.page.row.count.limit": "1000",
}
# Spark's default encoding of timestamps has no statistics at all.
LOOKUP_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def _configured_fields() -> Column:
    return F.array_distinct(F.array_remove(comma_list(F.col("index_fields")), ""))


def _usable_fields() -> Column:
    return F.filter(_configured_fields(), lambda name: name.isin(INDEXABLE_COLUMNS))


def index_fields(datasets: DataFrame) -> DataFrame:
    """List each dataset's index fields, and tell which are `usable`."""
    return datasets.select(
        *DATASET_KEY, F.posexplode(_configured_fields()).alias("position", "field_name")
    ).select(
        *DATASET_KEY,
        "field_name",
        (F.col("position") + 1).alias("field_no"),
        F.col("field_name").isin(INDEXABLE_COLUMNS).alias("usable"),
    )


def sort_by_index_fields(source: DataFrame, datasets: DataFrame) -> DataFrame:
    """Take the rows of `datasets`, each dataset sorted by its own usable fields, all in one range shuffle."""
    fields = datasets.select(*DATASET_KEY, _usable_fields().alias("_fields"))
    # At most one row per position and indexable column comes back, however many datasets there are.
    in_use = sorted(fields.select(F.posexplode("_fields")).distinct().collect())
    sort_keys = [
        F.when(F.get("_fields", position) == name, F.col(name))
        for position, name in in_use
    ]
    # The input partition comes last, so that a range can end inside a value that very many rows share.
    order = [*DATASET_KEY, *sort_keys, "_origin"]
    rows = lookup_join(
        source.withColumn("_origin", F.spark_partition_id()), fields, DATASET_KEY
    )
    return (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(*source.columns)
    )


def compute_field_stats(rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Count the `distinct_values` and `null_values` of each dataset's usable index fields in `rows`."""
    fields = index_fields(datasets).filter("usable").select(*DATASET_KEY, "field_name")
    tokens = {
        name: value_token(F.col(name), rows.schema[name].dataType)
        for name in INDEXABLE_COLUMNS
    }
    token = F.coalesce(
        *(
            F.when(F.col("field_name") == name, tokens[name])
            for name in INDEXABLE_COLUMNS
        )
    )
    return (
        lookup_join(rows, fields, DATASET_KEY)
        .groupBy(*DATASET_KEY, "field_name", token.alias("token"))
        .count()
        .groupBy(*DATASET_KEY, "field_name")
        .agg(
            F.count("token").alias("distinct_values"),
            F.sum(F.when(F.isnull("token"), F.col("count")).otherwise(0)).alias(
                "null_values"
            ),
        )
    )
