"""A small, versioned JSON document on shared storage with atomic updates."""

import json
import threading
from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from tablesync.storage.paths import get_file_system, hadoop_path

# HDFS rejects a rename onto an existing file. Local file systems do not, so serialize renames across threads.
_RENAME_LOCK = threading.Lock()


class VersionLog:
    """Stores each version of a document as a numbered file; the highest number is the current version.

    Each version is written to a temporary file and then renamed, so readers never see a partial write
    and only one of several concurrent writers can commit a given version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._path = partial(hadoop_path, spark)
        self._files = get_file_system(spark, folder)
        self._folder = folder
        self._known_version = 0

    def version(self) -> int:
        """Return the current version, or 0 if there is none, using O(log n) file existence checks."""
        version, stride = self._known_version, 1
        while stride:
            if self._files.exists(self._file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        self._known_version = version
        return version

    def read(self, version: int | None = None) -> dict:
        """Return the state at `version`, defaulting to the latest. Version 0 is the empty document."""
        version = self.version() if version is None else version
        if version == 0:
            return {}
        stream = self._files.open(self._file(version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def update(self, update_fn: Callable[[dict], dict]) -> dict:
        """Apply `update_fn` to the current state and commit the result, retrying on write conflicts."""
        while True:
            version = self.version()
            current_state = self.read(version)
            new_state = update_fn(current_state)
            if new_state == current_state or self._create(version + 1, new_state):
                return new_state

    def _file(self, version: int):
        return self._path(f"{self._folder}/{version:012d}.json")

    def _create(self, version: int, state: dict) -> bool:
        temp_path = self._path(f"{self._folder}/draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(state).encode())
        finally:
            stream.close()
        target_path = self._file(version)
        with _RENAME_LOCK:
            if not self._files.exists(target_path) and self._files.rename(
                temp_path, target_path
            ):
                return True
        if not self._files.exists(target_path):
            raise OSError(f"Could not store version {version} in {self._folder}")
        return False
