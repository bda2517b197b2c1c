"""Merge-on-read Parquet tables with atomic commits.

Plain Parquet supports neither row-level updates nor overwrites during reads. Each change is therefore
written to its own directory (a layer) and then atomically added to the table's layer list. Write cost
is proportional to the rows written, an interrupted write leaves the table unchanged, and files are
never modified or deleted.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.distributed.filters import bloom_semi_join, split_by_bloom_filter
from tablesync.distributed.joins import lookup_join
from tablesync.distributed.sizing import estimated_bytes, fits_broadcast
from tablesync.session import run_concurrently
from tablesync.storage.ledger import VersionLog
from tablesync.storage.paths import qualify_path
from tablesync.storage.scratch import materialize

# Compaction thresholds: the number of layers, and the ratio of total scan size to the largest layer.
MAX_LAYERS = 16
MAX_SCAN_FACTOR = 2.5


@dataclass(frozen=True)
class Layer:
    """A data directory that logically deletes rows of older layers whose `key` is listed in the `hides` directory."""

    rows: str
    schema: dict
    key: list[str] = field(default_factory=list)
    hides: str | None = None


def _parse_layers(state: dict) -> list[Layer]:
    return [Layer(**layer) for layer in state.get("layers", [])]


def _apply_deletes(df: DataFrame, deletes_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, deletes_df, deletes_df.columns[:-1], "left")
    return joined_df.filter(
        F.col("_layer") >= F.coalesce("_hidden_below", F.lit(0))
    ).drop("_hidden_below")


def _apply_deletes_pruned(df: DataFrame, deletes_df: DataFrame) -> DataFrame:
    """Apply deletes, shuffling only keys that pass a Bloom filter so cost scales with the changes, not table size."""
    key = deletes_df.columns[:-1]
    candidates_df, unaffected_df = split_by_bloom_filter(df, deletes_df, key)
    join_key = [*key, "_layer"]
    live_keys_df = materialize(
        _apply_deletes(candidates_df.select(*join_key).distinct(), deletes_df)
    )
    return unaffected_df.union(bloom_semi_join(candidates_df, live_keys_df, join_key))


def _first_layer_to_merge(sizes: list[int], latest_has_deletes: bool) -> int | None:
    # If a change rewrites most of the table, compacting the remaining rows is cheaper than one scan of the old layers.
    if (latest_has_deletes and 2 * sizes[-1] > sum(sizes[:-1])) or sum(
        sizes
    ) > MAX_SCAN_FACTOR * max(sizes):
        return 0
    if len(sizes) <= MAX_LAYERS:
        return None
    # Compact small layers together without rewriting a layer that exceeds their combined size.
    return max(
        (
            start
            for start in range(1, len(sizes) - 2)
            if sizes[start - 1] > sum(sizes[start:])
        ),
        default=0,
    )


class StoredTable:
    """A versioned table stored under `path`.

    A commit may include a `label` as an idempotency key. Repeating the latest commit with the same label
    leaves the data unchanged, so a restarted job or replayed micro-batch can safely retry its write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._ledger = VersionLog(spark, f"{path}/_ledger")

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._ledger.version()

    def label(self, version: int | None = None) -> str | None:
        """Return the commit label of `version`, defaulting to the latest."""
        return self._ledger.read(version).get("label")

    def has_applied(self, label: str) -> bool:
        """Return whether the latest commit has this label."""
        return self.label() == label

    def start_from(self, parquet_path: str, schema: StructType) -> "StoredTable":
        """Initialize a new table from existing Parquet data without copying or modifying it."""
        initial_state = {
            "layers": [
                asdict(
                    Layer(qualify_path(self.spark, parquet_path), schema.jsonValue())
                )
            ]
        }
        self._ledger.update(lambda state: state or initial_state)
        return self

    def read(
        self, version: int | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the table snapshot at `version`, defaulting to the latest.

        The `where` predicate is always pushed down to the Parquet scans, before the layers are combined.
        """
        layers = _parse_layers(self._ledger.read(version))
        if not layers:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self._visible_rows(layers, where)

    def touched_since(self, version: int, columns: Sequence[str]) -> DataFrame | None:
        """Return the distinct values of `columns` written or deleted after `version`, or None if they are unknown."""
        previous_layers = _parse_layers(self._ledger.read(version))
        layers = _parse_layers(self._ledger.read())
        new_layers = layers[len(previous_layers) :]
        if layers[: len(previous_layers)] != previous_layers or any(
            layer.key and not {*columns} <= {*layer.key} for layer in new_layers
        ):
            return None
        schema = StructType(
            [StructType.fromJson(layers[-1].schema)[name] for name in columns]
        )
        paths = {
            path for layer in new_layers for path in (layer.rows, layer.hides) if path
        }
        return self.spark.read.schema(schema).parquet(*paths).distinct()

    def expired_folders(self, keep_versions: int) -> list[str]:
        """List directories written by this table that its last `keep_versions` versions no longer reference."""
        snapshots = [
            _parse_layers(self._ledger.read(version))
            for version in range(self.version(), 0, -1)
        ]
        snapshot_dirs = [
            {layer.rows.rpartition("/")[0] for layer in layers} for layers in snapshots
        ]
        expired_dirs = (
            set()
            .union(*snapshot_dirs)
            .difference(*snapshot_dirs[: max(1, keep_versions)])
        )
        return sorted(
            path
            for path in expired_dirs
            if path.rpartition("/")[0] == qualify_path(self.spark, self.path)
        )

    def overwrite(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        layer = self.stage(df)
        self._ledger.update(lambda _: {"layers": [asdict(layer)], "label": label})
        return self.rows_of(layer)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df` to the table."""
        self.commit(self.stage(df), label)

    def upsert(
        self, df: DataFrame, key: Sequence[str], label: str | None = None
    ) -> DataFrame:
        """Upsert `df` by `key` and return the written rows."""
        staged = self.stage(df)
        self.commit(
            Layer(staged.rows, staged.schema, list(key), hides=staged.rows), label
        )
        return self.rows_of(staged)

    def replace(self, keys: DataFrame, df: DataFrame, label: str | None = None) -> None:
        """Delete stored rows that match `keys` on all of its columns, and insert `df`."""
        self.commit(self.stage(df, replacing=keys), label)

    def stage(
        self,
        df: DataFrame,
        replacing: DataFrame | None = None,
        options: Mapping[str, str] | None = None,
    ) -> Layer:
        """Write a layer with the given Parquet writer `options`. It is not visible to readers until `commit`."""
        layer_dir = qualify_path(self.spark, f"{self.path}/{uuid4().hex}")
        writer = df.write.options(**(options or {}))
        if replacing is None:
            writer.parquet(f"{layer_dir}/rows")
            return Layer(f"{layer_dir}/rows", df.schema.jsonValue())
        run_concurrently(
            self.spark,
            lambda: writer.parquet(f"{layer_dir}/rows"),
            lambda: replacing.write.parquet(f"{layer_dir}/hides"),
        )
        return Layer(
            f"{layer_dir}/rows",
            df.schema.jsonValue(),
            replacing.columns,
            f"{layer_dir}/hides",
        )

    def rows_of(self, layer: Layer) -> DataFrame:
        """Read the rows of a single layer."""
        return self._visible_rows([layer])

    def commit(self, layer: Layer, label: str | None = None) -> None:
        """Commit a staged layer, compacting older layers in the same commit if reads have become expensive."""
        base_layers = _parse_layers(self._ledger.read())
        if label is not None and self.has_applied(label):
            return
        compacted_layers = self._merged([*base_layers, layer])

        def add_layer(state: dict) -> dict:
            if label is not None and state.get("label") == label:
                return state
            # A concurrent commit makes this compaction stale, so defer compacting to a later commit.
            layers = (
                compacted_layers
                if _parse_layers(state) == base_layers
                else [*_parse_layers(state), layer]
            )
            return {"layers": list(map(asdict, layers)), "label": label}

        self._ledger.update(add_layer)

    def _merged(self, layers: list[Layer]) -> list[Layer]:
        """Compact layers before the latest if needed, replacing them with their staged live rows and delete keys."""
        if len(layers) < 2:
            return layers
        start = _first_layer_to_merge(
            [estimated_bytes(self.rows_of(layer)) for layer in layers],
            bool(layers[-1].key),
        )
        if start is None:
            return layers
        *older_layers, latest_layer = layers[start:]
        live_df = self._surviving_rows([*older_layers, latest_layer], len(older_layers))
        if start == 0:
            return [self.stage(live_df), Layer(latest_layer.rows, latest_layer.schema)]
        delete_dfs = self._hidden_keys(dict(enumerate(older_layers)), live_df.schema)
        *key_dfs, last_keys_df = [
            deletes_df.drop("_hidden_below") for deletes_df in delete_dfs
        ] or [None]
        delete_layers = [
            self.stage(live_df.filter(F.lit(False)), keys_df) for keys_df in key_dfs
        ]
        return [
            *layers[:start],
            *delete_layers,
            self.stage(live_df, last_keys_df),
            latest_layer,
        ]

    def _visible_rows(
        self, layers: list[Layer], where: Column | None = None
    ) -> DataFrame:
        # Deletes apply only to older layers, so the last layer with deletes and all later ones can be read directly.
        last_delete_index = max(
            (index for index, layer in enumerate(layers) if layer.key), default=0
        )
        schema = StructType.fromJson(layers[-1].schema)
        unaffected_df = self.spark.read.schema(schema).parquet(
            *(layer.rows for layer in layers[last_delete_index:])
        )
        if where is not None:
            unaffected_df = unaffected_df.filter(where)
        return (
            self._surviving_rows(layers, last_delete_index, where).union(unaffected_df)
            if last_delete_index
            else unaffected_df
        )

    def _surviving_rows(
        self, layers: list[Layer], count: int, where: Column | None = None
    ) -> DataFrame:
        """Return the rows of the first `count` layers after applying deletes from later layers."""
        schema = StructType.fromJson(layers[-1].schema)
        df = self._numbered(
            {index: layer.rows for index, layer in enumerate(layers[:count])}, schema
        )
        if where is not None:
            df = df.filter(where)
        for deletes_df in self._hidden_keys(
            dict(enumerate(layers[1:], start=1)), schema
        ):
            if fits_broadcast(deletes_df):
                df = _apply_deletes(df, deletes_df)
            else:
                df = _apply_deletes_pruned(df, deletes_df)
        return df.drop("_layer")

    def _hidden_keys(
        self, layers: Mapping[int, Layer], schema: StructType
    ) -> list[DataFrame]:
        """Return, per set of key columns, each deleted key with the index of the last layer that deletes it."""
        paths_by_key = defaultdict(dict)
        for index, layer in layers.items():
            if layer.key:
                paths_by_key[tuple(layer.key)][index] = layer.hides
        return [
            self._numbered(paths_by_layer, StructType([schema[name] for name in key]))
            .groupBy(*key)
            .agg(F.max("_layer").alias("_hidden_below"))
            for key, paths_by_layer in paths_by_key.items()
        ]

    def _numbered(
        self, paths_by_layer: Mapping[int, str], schema: StructType
    ) -> DataFrame:
        dfs = [
            self.spark.read.schema(schema)
            .parquet(path)
            .withColumn("_layer", F.lit(index))
            for index, path in paths_by_layer.items()
        ]
        return reduce(DataFrame.union, dfs)
