"""Serialize multiple datasets to CSV, each with its own columns, and parse the files back into rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablesync.distributed.filters import approx_semi_join
from tablesync.distributed.joins import lookup_join
from tablesync.functions.csv_lines import (
    split_fields,
    decode_field,
    is_header,
    encode_field,
)
from tablesync.functions.text import first_matching_label
from tablesync.model import CONTENT_COLUMNS, CONTENT_TYPES, DATASET_KEY
from tablesync.operators.counts import with_row_count
from tablesync.storage.scratch import materialize

ROWS_PER_FILE = 250_000


def plan_exports(
    datasets: DataFrame, column_catalog: DataFrame, published: DataFrame
) -> DataFrame:
    """Return each dataset's viewer table `columns`, `row_count`, export name (`dataset`) and any `problem`."""
    ordered_columns = F.sort_array(F.collect_list(F.struct("position", "column_name")))[
        "column_name"
    ]
    table_columns = (
        column_catalog.filter(F.col("column_name").isin(CONTENT_COLUMNS))
        .groupBy(
            F.col("table_schema").alias("viewer_schema"), "table_name", "column_name"
        )
        .agg(F.min("ordinal_position").alias("position"))
        .groupBy("viewer_schema", "table_name")
        .agg(ordered_columns.alias("columns"))
    )
    slug = F.left(
        F.regexp_replace(F.concat_ws("-", *DATASET_KEY), r"\W+", "-"), F.lit(80)
    )
    export_name = F.concat_ws(
        "-", slug, F.left(F.sha2(F.to_json(F.array(*DATASET_KEY)), 256), F.lit(16))
    )
    problem = first_matching_label(
        {"no_columns": F.isnull("columns"), "no_rows": F.col("row_count") == 0}
    )
    return (
        with_row_count(datasets, published, "row_count")
        .join(table_columns, ["viewer_schema", "table_name"], "left")
        .select(
            *DATASET_KEY,
            "columns",
            "row_count",
            export_name.alias("dataset"),
            problem.alias("problem"),
        )
    )


def serialize_rows(published: DataFrame, exports: DataFrame) -> DataFrame:
    """Serialize the planned `exports` as CSV, in parts of about `ROWS_PER_FILE` rows that each start with a header."""
    num_parts = F.ceil(F.col("row_count") / ROWS_PER_FILE)
    fields = F.array(
        *(
            encode_field(F.col(name), published.schema[name].dataType)
            for name in CONTENT_COLUMNS
        )
    )
    selected_fields = F.transform(
        "columns",
        lambda name: F.get(
            "fields", F.array_position(F.lit(CONTENT_COLUMNS), name) - 1
        ),
    )
    rows = lookup_join(
        approx_semi_join(published, exports, DATASET_KEY), exports, DATASET_KEY
    ).withColumn("fields", fields)
    rows = rows.select(
        F.array_join(selected_fields, ","),
        "dataset",
        F.pmod(F.xxhash64("objectid", "xmin", "fields"), num_parts),
    )
    headers = exports.select(
        F.array_join("columns", ","),
        "dataset",
        F.explode(F.sequence(F.lit(0), num_parts - 1)),
    )
    lines = headers.union(rows).toDF("value", "dataset", "part")
    return lines.repartition("dataset", "part").sortWithinPartitions(
        "dataset", "part", ~is_header(F.col("value"))
    )


def parse_lines(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Parse CSV lines from a file scan using each file's `header`. Columns missing from the header are null."""
    lines = lines.withColumn("file", F.col("_metadata.file_path"))
    headers = lines.filter(is_header(F.col("value"))).withColumnRenamed(
        "value", "header"
    )
    headers = headers.withColumn(
        "dataset", F.regexp_extract("file", r"/dataset=([^/]+)/part=\d+/[^/]+$", 1)
    )
    headers = materialize(
        headers.join(exports.select("dataset", *DATASET_KEY), "dataset")
    )
    rows = lookup_join(lines.filter(~is_header(F.col("value"))), headers, ["file"])
    rows = rows.withColumn(
        "fields",
        F.map_from_arrays(F.split("header", ","), split_fields(F.col("value"))),
    )
    decoded_columns = (
        decode_field(F.col("fields")[name], DataType.fromDDL(data_type)).alias(name)
        for name, data_type in CONTENT_TYPES.items()
    )
    return rows.select(*DATASET_KEY, "header", *decoded_columns)
