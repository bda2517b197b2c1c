"""Record linkage between edited rows and their published versions, for tables without a business key.

Rows are matched by content alone, starting with one block per dataset. An oversized block is split recursively on
the next column, and a source row skips that column if no published row in the block has its value. Once its block
is small, a source row is scored against all published rows in it by a logistic model. An edit could put it in the
wrong block, so blocking runs twelve times, starting once from each column.

Only blocks that are too large for one task are split with joins, one column per pass. All others are shuffled once,
and the remaining splits run locally in their task.
"""

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.joins import last_per_key, lookup_join
from tablesync.learning.logistic import LogisticModel
from tablesync.model import ATTRIBUTE_COLUMNS, DATASET_KEY, RECORD_KEY
from tablesync.storage.scratch import materialize, materialize_and_count

# A block with more distinct published rows than this is split.
SMALL_BLOCK_SIZE = 8
# A block with up to this many distinct rows is split within a task. This is also the approximate batch size.
TASK_CONTENTS = 10_000
REG_PARAM = 0.001

# Rows are matched within their dataset, and known pairs are kept separate from those to be matched.
_POOL_KEY = [*DATASET_KEY, "known"]
_SIDES = ("new", "old")
_CONTENT_COLUMNS = [*_POOL_KEY, "is_new", "id", "values"]
_BLOCK_COLUMNS = [*_POOL_KEY, "is_new", "id", "blanks", "shelf", "rivals"]

_PRIOR_MODEL = LogisticModel(
    0.0,
    {
        "log_rivals": -1.0,
        **{f"same_{name}": 1.5 for name in ATTRIBUTE_COLUMNS},
        **{f"other_{name}": -1.5 for name in ATTRIBUTE_COLUMNS},
        **{f"blank_{name}": -0.5 for name in ATTRIBUTE_COLUMNS},
    },
)


def hash_record_pairs(updates: DataFrame, known: Column) -> DataFrame:
    """Hash each attribute of the `get_updated_records` output into the arrays `new` and `old`, using 0 for null.

    `new_id` and `old_id` are the content hashes of the two versions.
    """

    def hash_attributes(side: str) -> Column:
        tokens = F.array(*(f"{side}.{name}" for name in ATTRIBUTE_COLUMNS))
        return F.transform(
            tokens,
            lambda token, position: F.nvl2(
                token, F.xxhash64(position, token), F.lit(0)
            ),
        )

    hashed = updates.select(
        *RECORD_KEY,
        known.alias("known"),
        "changed",
        *(hash_attributes(side).alias(side) for side in _SIDES),
    )
    return hashed.withColumns({f"{side}_id": F.xxhash64(side) for side in _SIDES})


def _split_blocks(df: DataFrame, depth: int) -> DataFrame:
    """Split blocks on the next column, keeping the sub-blocks that contain both source and published rows."""
    is_new, rivals = F.col("is_new"), F.col("rivals")
    value = F.get("values", (F.col("first_column") + depth) % len(ATTRIBUTE_COLUMNS))
    df = df.withColumn("narrower", F.xxhash64("shelf", value))
    sub_block_counts = materialize(
        df.groupBy("shelf", "narrower")
        .agg(F.count_if(~is_new).alias("agreeing"), F.count_if(is_new).alias("seeking"))
        .where("seeking > 0")
    )
    unmatched_counts = (
        sub_block_counts.where("agreeing = 0")
        .groupBy("shelf")
        .agg(F.sum("seeking").alias("passing"))
    )
    df = lookup_join(df, sub_block_counts.drop("shelf"), ["narrower"], "left")
    df = lookup_join(df, materialize(unmatched_counts), ["shelf"], "left")

    def build_block_struct(
        block_id: Column, published_count: Column, source_count_col: str
    ) -> Column:
        return F.struct(
            block_id.alias("shelf"),
            published_count.alias("rivals"),
            (published_count + F.col(source_count_col)).alias("size"),
        )

    has_match = F.col("agreeing") > 0
    matched_block = F.when(
        has_match, build_block_struct(F.col("narrower"), F.col("agreeing"), "seeking")
    )
    fallback_block = F.when(
        F.isnotnull("passing") & ~(is_new & has_match),
        build_block_struct(F.xxhash64("shelf"), rivals, "passing"),
    )
    reassigned = df.select(
        *_CONTENT_COLUMNS,
        "blanks",
        "first_column",
        F.inline(F.array(matched_block, fallback_block)),
    )
    return reassigned.where(F.isnotnull("shelf"))


def _split_blocks_locally(df: DataFrame) -> DataFrame:
    """Finish splitting blocks that fit in a task, as `_split_blocks` would, from `depth` for each of `first_columns`."""
    n_columns = len(ATTRIBUTE_COLUMNS)
    passthrough_cols = [name for name in _BLOCK_COLUMNS if name != "rivals"]

    def count_per_group(groups: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return np.bincount(groups, mask).astype(np.int64)[groups]

    def split_batch(batch: pa.Table) -> pa.Table:
        values = pd.factorize(batch["values"].combine_chunks().flatten().to_numpy())[
            0
        ].reshape(-1, n_columns)
        is_new = batch["is_new"].to_numpy()
        depth = batch["depth"].to_numpy()
        first_columns = batch["first_columns"].combine_chunks()
        row, first_column = (
            first_columns.value_parent_indices().to_numpy(),
            first_columns.flatten().to_numpy(),
        )
        block = (
            pd.factorize(batch["shelf"].to_numpy())[0][row] * n_columns + first_column
        )
        finished = []
        for step in range(n_columns + 1):
            published_counts = count_per_group(block, ~is_new[row])
            needs_split = (published_counts > SMALL_BLOCK_SIZE) & (
                depth[row] + step < n_columns
            )
            finished.append(
                np.stack([row, block * (n_columns + 1) + step, published_counts])[
                    :, ~needs_split
                ]
            )
            row, first_column, block = (
                row[needs_split],
                first_column[needs_split],
                block[needs_split],
            )
            sub_block = pd.factorize(
                block * values.size
                + values[row, (first_column + depth[row] + step) % n_columns]
            )[0]
            is_source = is_new[row]
            has_match = (count_per_group(sub_block, is_source) > 0) & (
                count_per_group(sub_block, ~is_source) > 0
            )
            in_fallback = (count_per_group(block, is_source & ~has_match) > 0) & ~(
                is_source & has_match
            )
            row, first_column = (
                np.concatenate([column[has_match], column[in_fallback]])
                for column in (row, first_column)
            )
            block = pd.factorize(
                np.concatenate([2 * sub_block[has_match], 2 * block[in_fallback] + 1])
            )[0]
        row, block_number, published_counts = map(
            pa.array, np.concatenate(finished, axis=1)
        )
        return (
            batch.select(passthrough_cols)
            .take(row)
            .append_column("number", block_number)
            .append_column("rivals", published_counts)
        )

    schema = df.select(
        *passthrough_cols,
        *(F.lit(0).cast("bigint").alias(name) for name in ("number", "rivals")),
    ).schema
    batches = df.withColumn(
        "batch", F.pmod("shelf", F.lit(df.count() // TASK_CONTENTS + 1))
    ).groupBy("batch")
    return batches.applyInArrow(split_batch, schema).withColumn(
        "shelf", F.xxhash64("shelf", "number")
    )


def _build_final_blocks(records: DataFrame) -> DataFrame:
    """Split blocks until each is small or has no columns left to split on.

    `shelf` is the block key, `rivals` counts the block's published rows, and `blanks` is a hash of a row's null mask.
    """
    records = materialize(
        records.withColumn(
            "blanks", F.xxhash64(F.transform("values", lambda value: value == 0))
        )
    )
    pool_sizes = records.groupBy(*_POOL_KEY).agg(
        F.count_if(~F.col("is_new")).alias("rivals"), F.count("*").alias("size")
    )
    is_oversized = F.col("rivals") > SMALL_BLOCK_SIZE
    fits_task = F.col("size") <= TASK_CONTENTS
    needs_join = is_oversized & ~fits_task
    first_columns = F.sequence(
        F.lit(0), F.when(is_oversized, len(ATTRIBUTE_COLUMNS) - 1).otherwise(0)
    )
    pools = lookup_join(records, materialize(pool_sizes), _POOL_KEY).withColumn(
        "shelf", F.xxhash64(*_POOL_KEY)
    )
    local_inputs = [
        pools.where(fits_task).withColumns(
            {"first_columns": first_columns, "depth": F.lit(0)}
        )
    ]

    remaining = pools.where(~fits_task).withColumn(
        "first_column", F.explode(first_columns)
    )
    remaining, pending_count = materialize_and_count(
        remaining.withColumn("shelf", F.xxhash64("shelf", "first_column")), needs_join
    )
    finished = []
    while pending_count and len(finished) < len(ATTRIBUTE_COLUMNS):
        sub_blocks = _split_blocks(remaining.where(is_oversized), depth=len(finished))
        finished.append(remaining.where(~is_oversized))
        reassigned, pending_count = materialize_and_count(sub_blocks, needs_join)
        split_state = {
            "first_columns": F.array("first_column"),
            "depth": F.lit(len(finished)),
        }
        local_inputs.append(
            reassigned.where(is_oversized & fits_task)
            .withColumns(split_state)
            .drop("first_column")
        )
        remaining = reassigned.where(~(is_oversized & fits_task))
    local_blocks = materialize(
        _split_blocks_locally(reduce(DataFrame.unionByName, local_inputs)).select(
            *_BLOCK_COLUMNS
        )
    )
    return reduce(
        DataFrame.union,
        (part.select(*_BLOCK_COLUMNS) for part in (local_blocks, *finished, remaining)),
    )


def candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Pair each distinct `new` row with the `old` rows in its final blocks, and compute each pair's features.

    Published rows in a block that no column could split all match its source rows on the same columns. Those
    that also have the same null mask would get the same score, so only one representative is kept.
    """
    distinct_new = pairs.groupBy(*_POOL_KEY, "new_id").agg(
        F.any_value("new").alias("new")
    )
    distinct_old = pairs.groupBy(*_POOL_KEY, "old_id").agg(
        F.any_value("old").alias("old"), F.min("record_id").alias("matched_record_id")
    )
    sides = (
        records.select(*_POOL_KEY, F.lit(side == "new"), f"{side}_id", side).toDF(
            *_CONTENT_COLUMNS
        )
        for side, records in zip(_SIDES, (distinct_new, distinct_old), strict=True)
    )
    blocks = _build_final_blocks(reduce(DataFrame.union, sides))

    published = blocks.where("NOT is_new").withColumnRenamed("id", "old_id")
    is_oversized = F.col("rivals") > SMALL_BLOCK_SIZE
    representatives = (
        published.where(is_oversized)
        .groupBy("shelf", "blanks")
        .agg(F.min("old_id").alias("old_id"))
    )
    block_index = (
        published.where(~is_oversized)
        .select("shelf", "old_id")
        .union(representatives.drop("blanks"))
    )
    candidates = materialize(
        lookup_join(blocks.where("is_new"), materialize(block_index), ["shelf"])
        .groupBy(*_POOL_KEY, F.col("id").alias("new_id"), "old_id")
        .agg(F.ceil(F.log2(F.min("rivals"))).cast("double").alias("log_rivals"))
    )
    return (
        lookup_join(candidates, distinct_old, [*_POOL_KEY, "old_id"])
        .join(distinct_new, [*_POOL_KEY, "new_id"])
        .withColumns(_agreement_features())
        .drop(*_SIDES)
    )


def _agreement_features() -> dict[str, Column]:
    """Build per-column indicators for equal values, different values, and a null on exactly one side."""
    features = {}
    for position, name in enumerate(ATTRIBUTE_COLUMNS):
        new = f"get(new, {position})"
        old = f"get(old, {position})"
        features[f"same_{name}"] = f"{new} = {old} AND {new} != 0"
        features[f"other_{name}"] = f"{new} != {old} AND {new} != 0 AND {old} != 0"
        features[f"blank_{name}"] = f"({new} = 0) != ({old} = 0)"
    return {
        name: F.expr(f"double({condition})") for name, condition in features.items()
    }


def fit(candidates: DataFrame, pairs: DataFrame) -> LogisticModel:
    """Train the match classifier on the candidates of the known pairs."""
    join_keys = [*_POOL_KEY, "new_id", "old_id"]
    true_matches = (
        pairs.where("known").select(*join_keys, F.lit(True).alias("is_true")).distinct()
    )
    return _PRIOR_MODEL.refit(
        candidates.where("known").join(true_matches, join_keys, "left"),
        F.isnotnull("is_true"),
        REG_PARAM,
    )


def best_matches(
    candidates: DataFrame, pairs: DataFrame, model: LogisticModel
) -> DataFrame:
    """Return the highest-scoring published record for the source row of each pair that is not `known`."""
    scored = candidates.where(~F.col("known")).select(
        *DATASET_KEY,
        "new_id",
        "old_id",
        "matched_record_id",
        model.probability().alias("score"),
    )
    top_matches = last_per_key(scored, [*DATASET_KEY, "new_id"], ["score", "old_id"])
    unlabeled = pairs.where(~F.col("known")).select(*RECORD_KEY, "new_id")
    pool_sizes = unlabeled.groupBy(*DATASET_KEY).agg(F.count("*").alias("candidates"))
    return lookup_join(
        lookup_join(unlabeled, pool_sizes, DATASET_KEY),
        top_matches,
        [*DATASET_KEY, "new_id"],
        "left",
    ).select(*RECORD_KEY, "candidates", "matched_record_id", "score")
