"""Round-trip tests for counting tokens per document by scanning token files for separators."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm.files import list_files
from tablesync.llm.token_counts import count_tokens

SEPARATOR = 257


@pytest.mark.parametrize(("id_type", "block_tokens"), [("<u2", 64), (">u4", 10**6)])
def test_counts_tokens_across_block_boundaries(spark, tmp_path, id_type, block_tokens):
    lengths_by_file = {
        "plain": [63, 0, 0, 62, 64, 5000, 1, 0],
        "cut off%20": [3, 200],
        "no separator": [128],
    }
    expected = []
    for name, lengths in lengths_by_file.items():
        # The separator's bytes appear across the boundary of token IDs 256 and 1. This unaligned match must be ignored.
        documents = [[*np.resize([256, 1], length), SEPARATOR] for length in lengths]
        token_ids = np.concatenate(documents).astype(id_type)
        (tmp_path / name).write_bytes(
            token_ids.tobytes()
            if name == "plain"
            else token_ids[:-1].tobytes() + b"\x01"
        )
        for index, length in enumerate(lengths):
            terminated = name == "plain" or index < len(lengths) - 1
            expected.append((index, sum(lengths[:index]) + index, length, terminated))
    (tmp_path / "empty").write_bytes(b"")
    (tmp_path / "stray byte").write_bytes(b"\x01")

    files_df = list_files(spark, str(tmp_path))
    files_df = (
        files_df.union(files_df)
        .union(files_df.select(F.lit(None), "length"))
        .withColumn("first", F.lit("other"))
    )
    counts = count_tokens(files_df, SEPARATOR, id_type, block_tokens).collect()
    assert sorted(tuple(row)[1:] for row in counts) == sorted(expected)
    assert len({row.path for row in counts}) == len(lengths_by_file)


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(list_files(spark, str(tmp_path)), SEPARATOR).collect() == []
