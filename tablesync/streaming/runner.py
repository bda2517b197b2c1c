"""Helpers for running streaming queries that write to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tablesync.distributed.joins import semi_join
from tablesync.fleet import Fleet
from tablesync.session import is_local, temporary_settings
from tablesync.storage.scratch import materialize
from tablesync.storage.table import StoredTable

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# Without a watermark, state grows with the input, so clusters use RocksDB to keep it on disk.
DISK_STATE = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Stream:
    """A streaming job that stores its checkpoint and tables in the output subdirectory `name`."""

    def __init__(self, fleet: Fleet, name: str):
        self._fleet = fleet
        self._name = name

    def table(self, name: str, starting_from: str | None = None) -> StoredTable:
        return self._fleet.table(f"{self._name}/{name}", starting_from)

    def drain(
        self,
        stream_df: DataFrame,
        target_table: StoredTable,
        write_batch: Callable[[DataFrame, str], object],
    ) -> DataFrame:
        """Pass all available new and updated rows to `write_batch`, then return the contents of `target_table`.

        On restart, Spark replays the interrupted micro-batch. `write_batch` receives a label that is
        stable across replays and must use it for any write that is not idempotent.
        """
        spark = self._fleet.spark
        writer = (
            stream_df.writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                f"{self._fleet.output_dir}/{self._name}/_checkpoint",
            )
            .trigger(availableNow=True)
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
            )
        )
        keep_current_provider = is_local(spark) or spark.conf.get(_STATE_PROVIDER, None)
        with temporary_settings(spark, {} if keep_current_provider else DISK_STATE):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not target_table.exists():
            write_batch(spark.createDataFrame([], stream_df.schema), "no-input")
        return target_table.read()


def union_with_stored(
    incoming_df: DataFrame, table: StoredTable, key_columns: list[str]
) -> DataFrame:
    """Union incoming rows with the stored rows that have matching keys."""
    if not table.exists():
        return incoming_df
    affected_keys_df = materialize(incoming_df.select(*key_columns).distinct())
    return incoming_df.unionByName(
        semi_join(table.read(), affected_keys_df, key_columns)
    )
