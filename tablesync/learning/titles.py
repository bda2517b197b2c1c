"""Fuzzy matching of free-text portal titles to table names, tolerating word order, abbreviations and typos.

A name is indexed by pairs of blocking keys: one from its rarest word, which is the most selective, and one from
its next rarest. A word shares at least one key with any abbreviation of it, and with any spelling that has a
single typo. The keys of all words in a title are looked up in the index, and only the resulting candidate pairs
are scored. The same blocking rule applies regardless of the number of names.

A name or title explodes into dozens of keys, far more than Spark's size estimates show, so broadcast joins are avoided.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.distributed.joins import last_per_key, lookup_join
from tablesync.learning.logistic import LogisticModel
from tablesync.storage.scratch import materialize

# Words outside this range only match exactly: shorter ones are too ambiguous, and no identifier has a longer one.
FUZZY_WORD_LENGTHS = (4, 63)
STEM_LENGTH = 4
MIN_ABBREVIATION_LENGTH = 3
ABBREVIATION_SIMILARITY = 0.9
MIN_SCORE = 0.2
REG_PARAM = 0.003

_PRIOR_MODEL = LogisticModel(
    -12.0, {"name_coverage": 8.0, "weakest_word": 8.0, "title_coverage": 2.0}
)


def _distinct_words(text_col: str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def _deletion_variant_hashes(word: Column) -> Column:
    """Hash a word and each of its single-character deletions."""
    max_position = F.when(
        F.length(word).between(*FUZZY_WORD_LENGTHS), F.length(word)
    ).otherwise(0)
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(0), max_position),
            lambda position: F.xxhash64(
                F.when(position == 0, word).otherwise(
                    F.overlay(word, F.lit(""), position, 1)
                )
            ),
        )
    )


def vocabulary(names: DataFrame) -> DataFrame:
    """Count the names that contain each word, keeping the `first_name` and `last_name` in sort order."""
    return (
        names.select("name", F.explode(_distinct_words("name")).alias("word"))
        .groupBy("word")
        .agg(
            F.count("*").alias("uses"),
            F.min("name").alias("first_name"),
            F.max("name").alias("last_name"),
        )
    )


def _abbreviation_hashes(word: Column) -> Column:
    """Hash each prefix of a word that could be its abbreviation."""
    max_length = F.least(
        F.greatest(F.length(word), F.lit(MIN_ABBREVIATION_LENGTH)),
        F.lit(FUZZY_WORD_LENGTHS[1]),
    )
    return F.transform(
        F.sequence(F.lit(MIN_ABBREVIATION_LENGTH), max_length),
        lambda length: F.xxhash64(F.left(word, length)),
    )


def _stem_hashes(word: Column) -> Column:
    """Return a word's coarse blocking keys: the hashes of its prefix and of that prefix's deletion variants."""
    return _deletion_variant_hashes(F.left(word, F.lit(STEM_LENGTH)))


def _placeholder_stem() -> Column:
    return F.array(F.lit(0).cast("bigint"))


def _index_names(names: DataFrame, vocab: DataFrame) -> DataFrame:
    """Index each name by each `spelling` of its rarest words, paired with each `stem` of a second word if it has one."""
    name_words = lookup_join(
        names.select("name", F.explode(_distinct_words("name")).alias("word")),
        vocab,
        ["word"],
        broadcast=False,
    )
    rarest_words = F.filter(
        "by_rarity", lambda word: word.uses == F.col("by_rarity")[0].uses
    )
    word = F.col("word")
    second_word = F.get(F.array_remove("by_rarity.word", F.col("word")), 0)
    return (
        name_words.groupBy("name")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "word"))).alias("by_rarity"))
        .select("name", "by_rarity", F.inline(rarest_words))
        .withColumn(
            "stem",
            F.explode(
                F.nvl2(second_word, _stem_hashes(second_word), _placeholder_stem())
            ),
        )
        .select(
            "name",
            "stem",
            F.explode(
                F.array_union(
                    _deletion_variant_hashes(word), _abbreviation_hashes(word)
                )
            ).alias("spelling"),
        )
    )


def _keys_in_index(
    titles: DataFrame, keys: Column, name_index: DataFrame, key_col: str
) -> DataFrame:
    """Explode each title's `keys`, keeping those that occur in column `key_col` of the name index."""
    title_keys = titles.select(
        "title", F.explode(F.array_distinct(keys)).alias(key_col)
    )
    return materialize(
        lookup_join(
            title_keys,
            name_index.select(key_col).distinct(),
            [key_col],
            "semi",
            broadcast=False,
        )
    )


def candidate_pairs(titles: DataFrame, names: DataFrame, vocab: DataFrame) -> DataFrame:
    """Pair each distinct title with the names indexed by its words, allowing a single-character typo."""
    name_index = materialize(_index_names(names, vocab))
    distinct_titles = materialize(titles.select("title").distinct())
    spellings, stems = (
        F.flatten(F.transform(_distinct_words("title"), key_fn))
        for key_fn in (_deletion_variant_hashes, _stem_hashes)
    )
    title_keys = _keys_in_index(
        distinct_titles, spellings, name_index, "spelling"
    ).join(
        _keys_in_index(
            distinct_titles, F.concat(stems, _placeholder_stem()), name_index, "stem"
        ).hint("merge"),
        "title",
    )
    return (
        lookup_join(title_keys, name_index, ["spelling", "stem"], broadcast=False)
        .select("title", "name")
        .distinct()
    )


def _word_similarity(title_word: Column, name_word: Column) -> Column:
    is_abbreviation = (
        F.length(title_word) >= MIN_ABBREVIATION_LENGTH
    ) & name_word.startswith(title_word)
    edit_similarity = 1 - F.levenshtein(title_word, name_word) / F.greatest(
        F.length(title_word), F.length(name_word)
    )
    return F.greatest(edit_similarity, F.when(is_abbreviation, ABBREVIATION_SIMILARITY))


def _mean(array_col: str) -> Column:
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x) / F.size(
        array_col
    )


def _with_features(pairs: DataFrame) -> DataFrame:
    """Add similarity features that measure how well the title's words cover the name's, and vice versa."""
    name_word_scores = F.transform(
        "name_words",
        lambda name_word: F.array_max(
            F.transform(
                "title_words",
                lambda title_word: _word_similarity(title_word, name_word),
            )
        ),
    )
    title_word_scores = F.transform(
        "title_words",
        lambda title_word: F.array_max(
            F.transform(
                "name_words", lambda name_word: _word_similarity(title_word, name_word)
            )
        ),
    )
    return (
        pairs.withColumns(
            {
                "title_words": _distinct_words("title"),
                "name_words": _distinct_words("name"),
            }
        )
        .filter(F.least(F.size("title_words"), F.size("name_words")) > 0)
        .withColumns({"of_name": name_word_scores, "of_title": title_word_scores})
        .select(
            *pairs.columns,
            _mean("of_name").alias("name_coverage"),
            F.array_min("of_name").alias("weakest_word"),
            _mean("of_title").alias("title_coverage"),
        )
    )


def fit(training: DataFrame, candidates: DataFrame, vocab: DataFrame) -> LogisticModel:
    """Train the match classifier on titles that have a `known_name`.

    Negative examples are the title's incorrect candidates and, for each of its words, two names that contain it.
    """
    labeled = materialize(training.select("title", "known_name").distinct())
    title_words = labeled.withColumn("word", F.explode(_distinct_words("title")))
    similar_names = lookup_join(title_words, vocab, ["word"], broadcast=False).select(
        "title",
        "known_name",
        F.explode(F.array("first_name", "last_name")).alias("name"),
    )
    examples = (
        labeled.withColumn("name", F.col("known_name"))
        .unionByName(labeled.join(candidates.hint("merge"), "title"))
        .unionByName(similar_names)
        .distinct()
    )
    return _PRIOR_MODEL.refit(
        _with_features(examples), F.col("name") == F.col("known_name"), REG_PARAM
    )


def predict_names(candidates: DataFrame, model: LogisticModel) -> DataFrame:
    """Return the best `predicted_name` and its `score` for each title, dropping scores below `MIN_SCORE`."""
    scored = _with_features(candidates).select(
        "title",
        F.col("name").alias("predicted_name"),
        model.probability().alias("score"),
    )
    return last_per_key(scored, ["title"], ["score", "predicted_name"]).filter(
        F.col("score") >= MIN_SCORE
    )
