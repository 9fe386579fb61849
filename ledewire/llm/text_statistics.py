"""Word, line and character statistics for each text. Words are compared without normalization."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledewire.llm.arrays import row_indices, remaining_in_row, row_sums
from ledewire.llm.texts import TokenizedTexts, split_words

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a three-word window that occurs twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_doubled_words": "words that are followed by themselves",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words whose letters are all capitals",
    "n_exclamations": "exclamation marks",
}


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the exact counts listed in ``STATISTICS``, computed over each full text."""
    words = split_words(texts)
    vocabulary = words.vocabulary
    remaining = remaining_in_row(words.offsets)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return row_sums(
            vocab_values.to_numpy(zero_copy_only=False)[words.codes], words.offsets
        )

    doc_word_codes = _factorize_pairs(row_indices(words.offsets), words.codes)
    n_lines, n_dup_lines = _count_lines(texts)
    is_doubled = (words.codes == np.roll(words.codes, -1)) & (remaining > 1)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": row_sums(
            _in_repeated_window(words, doc_word_codes, remaining), words.offsets
        ),
        "n_lines": n_lines,
        "n_distinct_words": row_sums(
            _is_first_occurrence(doc_word_codes), words.offsets
        ),
        "n_doubled_words": row_sums(is_doubled, words.offsets),
        "n_letter_words": sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_capital_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_exclamations": sum_per_text(pc.count_substring(vocabulary, "!")),
    }


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode distinct pairs as 0-based integer codes, in order of first occurrence."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each code from :func:`_factorize_pairs`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(
    words: TokenizedTexts, doc_word_codes: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    starts = np.flatnonzero(remaining >= 3)
    bigrams = _factorize_pairs(doc_word_codes[starts], words.codes[starts + 1])
    trigrams = _factorize_pairs(bigrams, words.codes[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(remaining), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    offsets = lines_per_text.offsets.to_numpy()
    has_words = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    doc_line_codes = _factorize_pairs(
        row_indices(offsets), lines.dictionary_encode().indices.to_numpy()
    )
    return row_sums(has_words, offsets), row_sums(
        has_words & ~_is_first_occurrence(doc_line_codes), offsets
    )
