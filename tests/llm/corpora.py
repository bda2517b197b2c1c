"""Small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tablesync.llm.lots import MAX_ROWS_PER_KEY

Doc = tuple[int | None, str | None]

_SYLLABLES = ["ka", "lo", "mi", "né", "tu", "Ra", "sö", "語", "ven", "ix"]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int) -> str:
    return (
        " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def make_edge_case_corpus(seed: int = 0) -> list[Doc]:
    """Build a corpus with exact and near duplicates, shared passages, nulls, duplicate IDs and repetitive texts."""
    rng = random.Random(seed)
    passage = random_text(rng, 30)
    template = random_text(rng, 90)
    texts = [
        *(random_text(rng, rng.randint(1, 80)) for _ in range(25)),
        *(
            f"{random_text(rng, rng.randint(1, 9))}\n{passage} {random_text(rng, 3)}"
            for _ in range(25)
        ),
        *(apply_random_edits(rng, template, rng.randint(0, 4)) for _ in range(40)),
        *[
            template.upper(),
            template.replace(" ", " \t"),
            "a" * 3000,
            "ab " * 700,
            "é" * 200,
            "Two words",
        ]
        * 2,
        *[
            None,
            "",
            " \n ",
            "two\x0bWORDS",
            "x" * 49,
            "x" * 49,
            "y" * 50,
            "y" * 50,
            "\0" * 60,
        ]
        * 2,
        f"{passage} {passage}",
    ]
    rng.shuffle(texts)
    unrelated_text = random_text(rng, 40)
    return [
        *enumerate(texts, start=-5),
        *[
            (7, unrelated_text),
            (7, unrelated_text),
            (7, f"{unrelated_text} more"),
            (2**40, passage),
        ],
        *[
            (None, template),
            (None, None),
            (None, unrelated_text),
            (None, random_text(rng, 20)),
        ],
        *[(11, f"{passage} Over and over.")] * (MAX_ROWS_PER_KEY + 1),
    ]


def make_docs_df(
    spark: SparkSession, rows: Iterable[Doc], **extra_columns: list
) -> DataFrame:
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).coalesce(3)


def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def load_sample_table(name: str = "documents", folder: str | None = None) -> list[dict]:
    return pq.read_table(
        os.path.join(folder or sample_dir(), f"{name}.parquet")
    ).to_pylist()


def load_sample_corpus() -> list[Doc]:
    return [(row["doc_id"], row["text"]) for row in load_sample_table()]


def rank(doc_id: int | None) -> float:
    """Return a sort key that orders document IDs with nulls last."""
    return float("inf") if doc_id is None else doc_id
