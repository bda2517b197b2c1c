"""Line-level quality filtering: remove low-quality lines and reject documents that lose too much text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablesync.llm.arrays import (
    as_mask,
    factorize,
    lengths_to_offsets,
    run_indices,
    run_counts,
    run_sums,
)
from tablesync.llm.documents import (
    Columns,
    map_text_chunks,
    valid_text,
    with_struct_fields,
)
from tablesync.llm.words import Words, split_words

LINE_RULES = ("navigation", "punctuation", "capitals", "boilerplate", "repeated")

# Symbols that are rare in prose, and delimiters between navigation menu entries.
SYMBOLS = b"#*$%&|<>"
MENU_SEPARATOR = r"\s[|>»›·•]\s"

# Case-insensitive regex patterns for website navigation and boilerplate text.
NAVIGATION_PHRASES = (
    "skip to (main )?content",
    "back to top",
    "read more",
    "(sign|log) ?in",
    "(next|previous) page",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "(privacy|cookie) policy",
    "terms of (use|service)",
    "uses? (of )?cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

_SENTENCE_END_PATTERN = r"""[.!?…।؟]["'”’»)\]]*(\s|$)|[。！？]|:\s*$"""
_REPEAT_WINDOW = 3

_RESULT_SCHEMA = f"""
    text string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, lost_share double,
    removed_lines struct<{", ".join(f"{rule}: bigint" for rule in LINE_RULES)}>
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `clean_lines`. Each `*_share` is a fraction of the characters in words."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    max_symbol_share: float = 0.1
    max_capital_share: float = 0.6
    words_per_menu_entry: int = 5
    max_boilerplate_words: int = 30
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove low-quality lines from `text` and flag the documents that pass the quality checks as `kept`.

    A line containing words is removed by the first matching rule below. `removed_lines` holds the count per rule.

    - navigation: short entries delimited by separators such as `|`, or a short phrase such as "back to top".
    - punctuation: no sentence-ending punctuation, or too high a ratio of symbols and repeated `!` or `?`.
    - capitals: more than two words, mostly in uppercase A-Z.
    - boilerplate: a short line containing a phrase such as "all rights reserved".
    - repeated: a duplicate of an earlier line in the same document.

    `lost_share` is the fraction of the text that was removed. Metrics on the input text are `n_words`,
    `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` (words covered by a trigram that occurs more
    than once). `base_failed` flags input that is too short or too repetitive. `kept` is true unless
    `base_failed` is set or `lost_share` exceeds `max_lost_share`.

    Each document is evaluated independently and in full. Null or empty text has no words and fails. Empty input
    returns no rows, and existing columns with the names above are overwritten.
    """
    return with_struct_fields(
        docs,
        map_text_chunks(
            lambda texts: _clean_texts(texts, rules), _RESULT_SCHEMA, valid_text()
        ),
    )


def _clean_texts(texts: pa.Array, rules: QualityRules) -> Columns:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    line_offsets = lines_by_doc.offsets.to_numpy()
    words = split_words(lines)
    byte_offsets = lengths_to_offsets(pc.binary_length(lines).to_numpy())
    char_counts = run_sums(words.lengths, words.offsets) - run_counts(
        words.data & 0xC0 == 0x80, byte_offsets
    )
    symbol_counts = run_counts(_is_one_of(words.data, SYMBOLS), byte_offsets)

    has_words = char_counts > 0
    is_duplicate = has_words & _duplicate_mask(
        run_indices(np.diff(line_offsets)) * len(lines) + factorize(lines)[0]
    )
    failures = {
        **_line_rule_failures(
            lines, words, byte_offsets, char_counts, symbol_counts, rules
        ),
        "repeated": is_duplicate,
    }
    is_removed = np.zeros(len(lines), bool)
    counts_by_rule = []
    for rule in LINE_RULES:
        failed = failures[rule] & has_words & ~is_removed
        counts_by_rule.append(run_counts(failed, line_offsets))
        is_removed |= failed

    word_offsets = words.offsets[line_offsets]
    n_words = np.diff(word_offsets)
    word_chars = run_sums(char_counts, line_offsets)
    n_repeat_words = run_counts(_in_repeated_window(words, n_words), word_offsets)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    lost_share = run_sums(char_counts * is_removed, line_offsets) / np.maximum(
        word_chars, 1
    )
    retained_lines = pa.LargeListArray.from_arrays(
        lengths_to_offsets(~is_removed)[line_offsets], lines.filter(~is_removed)
    )
    return {
        "text": pc.binary_join(retained_lines, pa.scalar("\n", lines.type)),
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": run_sums(symbol_counts, line_offsets),
        "n_dup_lines": run_counts(is_duplicate, line_offsets),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        "lost_share": lost_share,
        "removed_lines": pa.StructArray.from_arrays(counts_by_rule, LINE_RULES),
    }


def _line_rule_failures(
    lines: pa.Array,
    words: Words,
    byte_offsets: np.ndarray,
    char_counts: np.ndarray,
    symbol_counts: np.ndarray,
    rules: QualityRules,
) -> dict[str, np.ndarray]:
    word_counts = np.diff(words.offsets)

    def match_short_lines(max_words: int, phrases: tuple[str, ...]) -> np.ndarray:
        mask = (word_counts <= max_words) & bool(phrases)
        mask[mask] = as_mask(
            pc.match_substring_regex(
                lines.filter(mask), rf"(?i)\b({'|'.join(phrases)})\b"
            )
        )
        return mask

    separator_counts = pc.count_substring_regex(lines, MENU_SEPARATOR).to_numpy()
    is_menu = (separator_counts > 0) & (
        word_counts - separator_counts
        <= rules.words_per_menu_entry * (separator_counts + 1)
    )
    is_emphasis_mark = _is_one_of(words.data, b"!?")
    is_repeated_mark = np.append(False, is_emphasis_mark) & np.append(
        is_emphasis_mark, False
    )
    is_repeated_mark[byte_offsets] = False
    noise_counts = symbol_counts + 2 * run_counts(is_repeated_mark, byte_offsets)
    has_sentence_end = as_mask(pc.match_substring_regex(lines, _SENTENCE_END_PATTERN))
    uppercase_counts = run_counts(
        (words.data >= ord("A")) & (words.data <= ord("Z")), byte_offsets
    )
    return {
        "navigation": is_menu
        | match_short_lines(rules.words_per_menu_entry, rules.navigation_phrases),
        "punctuation": ~has_sentence_end
        | (noise_counts > rules.max_symbol_share * char_counts),
        "capitals": (word_counts > 2)
        & (uppercase_counts > rules.max_capital_share * char_counts),
        "boilerplate": match_short_lines(
            rules.max_boilerplate_words, rules.boilerplate_phrases
        ),
    }


def _is_one_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _in_repeated_window(words: Words, n_words: np.ndarray) -> np.ndarray:
    """Return a mask of words covered by an n-gram repeated within their document. N-gram keys are collision-free."""
    word_ids, vocabulary = factorize(words.strings())
    doc_indices = run_indices(n_words)
    starts = np.flatnonzero(
        doc_indices[: 1 - _REPEAT_WINDOW] == doc_indices[_REPEAT_WINDOW - 1 :]
    )
    keys = doc_indices[starts]
    for offset in range(_REPEAT_WINDOW):
        if (int(keys.max(initial=0)) + 1) * len(vocabulary) >= 2**63:
            keys = factorize(keys)[0]
        keys = keys * len(vocabulary) + word_ids[starts + offset]
    sorted_keys = np.sort(keys)
    repeated_starts = starts[
        as_mask(
            pc.is_in(
                keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
            )
        )
    ]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask
