"""Per-row text quality statistics, computed with built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystrata.llm.columns import WORD_PATTERN, bind_once, words

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_WINDOW_WORDS = 3


def text_counts(text: Column) -> Column:
    """Return a struct of counts over the whole text. All counts are 0 for null or empty text.

    `word_chars` counts code points in words, `n_symbols` counts characters in `#*$%&|<>`, and `n_dup_lines` counts lines
    that contain a word and duplicate an earlier line. `n_repeat_words` counts words covered by a repeated trigram.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(word_array: Column) -> Column:
        fields = {
            "n_words": F.size(word_array),
            "word_chars": F.length(F.concat_ws("", word_array)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": F.when(
                F.size(word_array) > _WINDOW_WORDS, _count_words_in_repeats(word_array)
            ).otherwise(0),
            "n_lines": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("\n")))
            + F.sign(F.size(word_array)),
            "n_capitals": F.regexp_count(text, F.lit(_UPPERCASE_PATTERN)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    return bind_once(words(text), build_counts)


def text_ratios(counts: Column) -> Column:
    """Return a struct of `text_counts` normalised by text length, so the same thresholds apply to texts of any size."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return F.struct(
        ratio("n_symbols", "n_words").alias("symbols_per_word"),
        ratio("n_capitals", "word_chars").alias("capital_share"),
        ratio("n_repeat_words", "n_words").alias("repeat_word_share"),
        ratio("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_words", "n_lines").alias("words_per_line"),
    )


def _count_words_in_repeats(word_array: Column) -> Column:
    """Count the words covered by repeated trigrams. Trigrams are sorted with their positions to make duplicates adjacent."""
    num_ngrams = F.size(word_array) - (_WINDOW_WORDS - 1)
    shifted = [
        F.slice(word_array, shift + 1, num_ngrams).alias(f"word_{shift}")
        for shift in range(_WINDOW_WORDS)
    ]
    sorted_ngrams = F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), num_ngrams).alias("start"))
    )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            matches = [
                ngrams[i][f"word_{shift}"] == ngrams[i - 1][f"word_{shift}"]
                for shift in range(_WINDOW_WORDS)
            ]
            return matches[2] & matches[1] & matches[0]

        dup_indices = F.filter(F.sequence(F.lit(1), num_ngrams - 1), equals_previous)
        return F.sort_array(
            F.flatten(
                F.transform(
                    dup_indices, lambda i: F.array(ngrams[i - 1].start, ngrams[i].start)
                )
            )
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return bind_once(
        bind_once(sorted_ngrams, find_duplicate_starts), count_covered_words
    )
