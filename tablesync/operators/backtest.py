"""Backtesting of candidate drift thresholds against historical row counts.

A blocked run publishes nothing, so each decision depends on earlier ones and the run history must be processed
sequentially. Histories are split into chunks of bounded size, with state carried from one chunk to the next.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.ordered import with_preceding_aggregates
from tablesync.functions.drift import breach
from tablesync.model import DATASET_KEY
from tablesync.operators.facts import RUN_ORDER
from tablesync.storage.scratch import materialize

RUNS_PER_CHUNK = 250_000

_INITIAL_STATE = "struct(0L AS runs, 0L AS blocked, 0L AS in_a_row, 0L AS longest_block, bigint(NULL) AS final_count)"


def backtest_thresholds(
    runs: DataFrame, thresholds: Sequence[int], runs_per_chunk: int = RUNS_PER_CHUNK
) -> DataFrame:
    """Count the runs each threshold would have blocked per dataset, both in total and as the longest consecutive streak."""
    chunks = materialize(_chunk_row_counts(runs, runs_per_chunk))
    last_chunk = chunks.agg(F.max("chunk")).first()[0] or 0
    replayed = _replay_chunks(
        chunks.filter(F.col("chunk") == 0)
        .withColumn("threshold_pct", F.explode(F.lit(list(thresholds))))
        .withColumn("state", F.expr(_INITIAL_STATE))
    )
    final_states = []
    for chunk in range(1, last_chunk + 1):
        states = materialize(replayed)
        may_have_more_runs = F.col("state.runs") == chunk * runs_per_chunk
        final_states.append(states.filter(~may_have_more_runs))
        replayed = _replay_chunks(
            states.filter(may_have_more_runs).join(
                chunks.filter(F.col("chunk") == chunk), DATASET_KEY, "left"
            )
        )
    return (
        reduce(DataFrame.union, final_states, replayed)
        .select(*DATASET_KEY, "threshold_pct", "state.*")
        .drop("in_a_row")
    )


def _chunk_row_counts(runs: DataFrame, runs_per_chunk: int) -> DataFrame:
    row_counts = runs.select(*DATASET_KEY, *RUN_ORDER, "row_count")
    return (
        with_preceding_aggregates(
            row_counts, DATASET_KEY, RUN_ORDER, counts={"position": F.lit(True)}
        )
        .groupBy(
            *DATASET_KEY, F.floor(F.col("position") / runs_per_chunk).alias("chunk")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "row_count")))[
                "row_count"
            ].alias("counts")
        )
    )


def _next_state(state: Column, count: Column) -> Column:
    """Update the state by checking one run against the last accepted row count. The first run has no baseline and always passes."""
    base_state = state.withField("runs", state.runs + 1)
    accepted_state = base_state.withField(
        "in_a_row", F.lit(0).cast("bigint")
    ).withField("final_count", count)
    blocked_state = (
        base_state.withField("blocked", state.blocked + 1)
        .withField("in_a_row", state.in_a_row + 1)
        .withField("longest_block", F.greatest(state.longest_block, state.in_a_row + 1))
    )
    return F.when(
        breach(count, state.final_count, F.col("threshold_pct")).isNull(),
        accepted_state,
    ).otherwise(blocked_state)


def _replay_chunks(chunks: DataFrame) -> DataFrame:
    state = F.coalesce(F.aggregate("counts", "state", _next_state), "state")
    return chunks.select(*DATASET_KEY, "threshold_pct", state.alias("state"))
