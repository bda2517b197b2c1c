"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.arrays import as_bytes, as_mask, lengths_to_offsets
from tablesync.llm.documents import (
    Columns,
    chunk_texts,
    map_text_chunks,
    valid_text,
    with_struct_fields,
)
from tablesync.llm.hashing import window_hashes

UNDETERMINED = "und"

# Upper bound on languages times features, which limits the broadcast matrix to 128 MB.
MAX_MODEL_CELLS = 1 << 25

_CHARACTERS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class NgramFeatures:
    """Lowercase character n-grams of length 1 to `max_order`, hashed to `bits` bits."""

    max_order: int = 4
    bits: int = 17

    @property
    def count(self) -> int:
        return 1 << self.bits

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sparse text-by-feature matrix in batches of (row offsets, feature ids by order and position).

        N-grams that extend past the end of their text get the padding feature id `count`.
        """
        lowercased = pc.utf8_lower(texts)
        code_points = np.frombuffer(
            as_bytes(lowercased)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
        padded = np.append(code_points, np.zeros(self.max_order, np.uint32))
        for start in range(0, len(code_points), _CHARACTERS_PER_BATCH):
            size = min(_CHARACTERS_PER_BATCH, len(code_points) - start)
            feature_ids = np.empty((self.max_order, size), np.intp)
            for order_idx in range(self.max_order):
                feature_ids[order_idx] = window_hashes(
                    padded[start : start + size + order_idx], order_idx + 1
                ) >> (32 - self.bits)
            for order_idx in range(1, self.max_order):
                tail_positions = offsets - start - order_idx
                feature_ids[
                    order_idx:,
                    tail_positions[(tail_positions >= 0) & (tail_positions < size)],
                ] = self.count
            yield np.clip(offsets - start, 0, size), feature_ids


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier: `languages`, their `log_priors` and a feature-by-language `log_probabilities` matrix."""

    features: NgramFeatures
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the most likely language of the full `text`, and `score`, its posterior probability.

        Null texts and texts with no letters get `UNDETERMINED` and a score of 0, as do all texts if the model has
        no languages. Ties are broken by language sort order. Rows are classified independently. Empty input
        returns no rows. Existing columns with the output names are overwritten.
        """
        features = self.features
        log_priors = self.log_priors
        labels = pa.array([*self.languages, UNDETERMINED])
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
            np.pad(self.log_probabilities, [(0, 1), (0, 0)])
        )

        def classify(texts: pa.Array) -> Columns:
            scores = np.tile(log_priors, (len(texts), 1))
            for offsets, feature_ids in features.of(texts):
                rows = np.flatnonzero(np.diff(offsets))
                position_scores = sum(
                    broadcast_log_probs.value.take(ids, axis=0) for ids in feature_ids
                )
                scores[rows] += np.add.reduceat(
                    position_scores, offsets[rows], dtype=np.float64
                )
            posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            has_letter = as_mask(pc.match_substring_regex(texts, r"\pL"))
            label_indices = np.where(has_letter, scores.argmax(axis=1), len(log_priors))
            return {
                "lang_pred": labels.take(label_indices),
                "score": posterior * has_letter,
            }

        return with_struct_fields(
            docs,
            map_text_chunks(classify, "lang_pred string, score double", valid_text()),
        )


def train(
    labelled_df: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on the full `text` and the `lang` label of each row, skipping rows where either is null.

    N-grams are counted per partition and summed in Spark, so only the model's matrix is collected to the driver.
    """
    train_df = labelled_df.filter("lang IS NOT NULL AND text IS NOT NULL")
    train_df = train_df.select(F.col("lang").cast("string"), valid_text().alias("text"))
    max_languages = MAX_MODEL_CELLS // features.count
    doc_counts = Counter(dict(train_df.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"A model with {features.bits} feature bits holds at most {max_languages} languages."
        )
    languages = sorted(doc_counts)
    width = features.count + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(len(languages) * width, np.int64)
        for batch in batches:
            for language in pc.unique(batch["lang"]).to_pylist():
                language_counts = partition_counts[languages.index(language) * width :][
                    :width
                ]
                for chunk in chunk_texts(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    for _, feature_ids in features.of(chunk):
                        language_counts += np.bincount(
                            feature_ids.ravel(), minlength=width
                        )
        cells = np.flatnonzero(partition_counts)
        yield pa.record_batch({"cell": cells, "n": partition_counts[cells]})

    cell_counts = (
        train_df.mapInArrow(count_ngrams, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(len(languages) * width)
    counts[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    smoothed = counts.reshape(-1, width)[:, :-1].T + smoothing
    log_priors = np.log(
        [doc_counts[language] / doc_counts.total() for language in languages]
    )
    log_probabilities = np.ascontiguousarray(
        np.log(smoothed / smoothed.sum(axis=0)), np.float32
    )
    return LanguageModel(features, languages, log_priors, log_probabilities)
