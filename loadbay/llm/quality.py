"""Text quality filters: threshold rules compiled into a single projection of built-in Spark functions."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.columns import any_of, column, matching_labels
from loadbay.llm.batches import sanitize_text, with_struct_fields
from loadbay.llm.expressions import let
from loadbay.llm.stop_words import STOP_WORDS

REPEAT_WINDOW = 8

# In Java regexes, whitespace means the space character and the ASCII control characters from tab to carriage return.
_WORD = r"\S+"


@dataclass(frozen=True)
class Threshold:
    """A quality rule that fails when `count`, or the ratio `count / per`, is below `least` or above `most`.

    `count` and `per` name metrics from `judge_quality`. The rule is skipped for documents under `from_words` words.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def is_broken(self, counts: Column) -> Column:
        def compare_to_limit(limit: float) -> Column:
            fraction = Fraction(str(limit)).limit_denominator(1_000_000)
            return (
                counts[self.count] * fraction.denominator
                - (counts[self.per] if self.per else 1) * fraction.numerator
            )

        below_min = [] if self.least is None else [compare_to_limit(self.least) < 0]
        above_max = [] if self.most is None else [compare_to_limit(self.most) > 0]
        return any_of(below_min + above_max) & (counts["n_words"] >= self.from_words)


TOO_SHORT = Threshold("too_short", "n_words", least=20)
REPEATED_PASSAGES = Threshold(
    "repeated_passages", "n_repeat_words", "n_words", most=0.3
)

PROSE_THRESHOLDS = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Threshold("word_length", "word_chars", "n_words", least=2.5, most=12),
    Threshold("symbols", "n_symbols", "n_words", most=0.2),
    Threshold("few_letters", "n_non_letters", "word_chars", most=0.5),
    Threshold("capitals", "n_capitals", "word_chars", most=0.35),
    Threshold("few_stop_words", "n_stop_words", "n_words", least=0.02, from_words=50),
    Threshold("doubled_words", "n_doubled_words", "n_words", most=0.3),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Threshold("cut_off_lines", "n_ellipsis_lines", "n_lines", most=0.5),
)


def judge_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    *,
    text: str = "text",
    language: str | None = None,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Add quality metrics, the names of failed rules (`broken_rules`), and a `kept` flag that is true if all pass.

    Words are split on ASCII whitespace, and blank lines are ignored. The metrics are:

    - `n_words`, `word_chars`, `n_symbols` (any of `#*$%&|<>`), `n_capitals` and `n_non_letters`;
    - `n_stop_words`: null if the value of the `language` column is not in `stop_words`, in which case its rules pass;
    - `n_doubled_words` (same as the previous word) and `n_repeat_words` (inside any repeated 8-word window);
    - `n_lines`, `n_dup_lines` (duplicates of an earlier line), `n_bullet_lines` and `n_ellipsis_lines`.

    All counts are zero for null or empty text, and limits are inclusive. Rows are evaluated independently, without a
    shuffle, in O(n log n) time in the text length. Existing columns with these names are overwritten.
    """
    return with_struct_fields(
        documents, _quality_result(thresholds, text, language, stop_words)
    )


def keep_good_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    *,
    text: str = "text",
    language: str | None = None,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Filter to the rows that pass every rule in `judge_quality`, leaving all columns unchanged."""
    return documents.filter(
        _quality_result(thresholds, text, language, stop_words)["kept"]
    )


def _quality_result(
    thresholds: Sequence[Threshold],
    text: str,
    language: str | None,
    stop_words: Mapping[str, Sequence[str]],
) -> Column:
    is_unsupported_language = (
        F.lit(False) if language is None else ~column(language).isin(list(stop_words))
    )
    all_stop_words = sorted({word for words in stop_words.values() for word in words})

    def evaluate_quality(parts: Column) -> Column:
        counts = (
            _character_counts(parts["rare"])
            | _word_counts(parts["words"])
            | _line_counts(parts["lines"])
        )
        n_stop_words = F.size(
            F.filter(parts["words"], lambda word: F.lower(word).isin(all_stop_words))
        )
        counts["n_stop_words"] = F.when(is_unsupported_language, None).otherwise(
            n_stop_words
        )

        def apply_rules(metrics: Column) -> Column:
            failed_rules = matching_labels(
                (rule.name, rule.is_broken(metrics)) for rule in thresholds
            )
            metric_cols = (metrics[name].alias(name) for name in counts)
            return F.struct(
                *metric_cols,
                failed_rules.alias("broken_rules"),
                (F.size(failed_rules) == 0).alias("kept"),
            )

        return let(
            F.struct(
                *(count.cast("long").alias(name) for name, count in counts.items())
            ),
            apply_rules,
        )

    return let(let(sanitize_text(text), _split_text), evaluate_quality)


def _split_text(text: Column) -> Column:
    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    # The character counts ignore spaces and lowercase ASCII letters, so strip them to leave much less text to scan.
    remaining_chars = F.regexp_replace(text, f"[ {string.ascii_lowercase}]++", "")
    return F.struct(
        remaining_chars.alias("rare"), words.alias("words"), lines.alias("lines")
    )


def _character_counts(chars: Column) -> dict[str, Column]:
    patterns = {
        "n_symbols": "[#*$%&|<>]",
        "n_capitals": r"\p{Lu}",
        "n_non_letters": r"[^\p{L}\p{M}\s]",
    }
    return {
        name: F.regexp_count(chars, F.lit(pattern))
        for name, pattern in patterns.items()
    }


def _word_counts(words: Column) -> dict[str, Column]:
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_repeat_words": _words_in_repeated_windows(words),
    }


def _line_counts(lines: Column) -> dict[str, Column]:
    return {
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(
                lines, lambda line: F.ltrim(line).substr(1, 2).isin("- ", "* ", "• ")
            )
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.substr(-8, 8).rlike(r"(\.\.\.|…)\s*$"))
        ),
    }


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated windows. Hashes rule out most texts cheaply; hash matches are verified on the words."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def count_covered_words(sorted_starts: Column) -> Column:
        increments = F.transform(
            sorted_starts,
            lambda start, i: F.least(
                start - F.get(sorted_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        candidate_starts = _filter_repeated_starts(starts, lambda start: hashes[start])
        repeated_starts = _filter_repeated_starts(
            candidate_starts,
            lambda start: F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " "),
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(repeated_starts), count_covered_words)
        )

    return F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(
        let(_window_hashes(words), count_repeated_words)
    )


def _window_hashes(words: Column) -> Column:
    """Hash the window starting at each word by combining half-window hashes, so each word is read only once."""

    def double_window(half_hashes: Column, width: int) -> Column:
        return let(
            half_hashes,
            lambda hashes: F.zip_with(
                hashes,
                F.slice(hashes, width + 1, F.size(hashes)),
                lambda a, b: F.hash(a, b),
            ),
        )

    widths = (1 << power for power in range(REPEAT_WINDOW.bit_length() - 1))
    return reduce(double_window, widths, F.transform(words, lambda word: F.hash(word)))


def _filter_repeated_starts(starts: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements of `starts` whose `key` occurs more than once."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["key"].isin(
                F.get(sorted_entries, i - 1)["key"], F.get(sorted_entries, i + 1)["key"]
            )

        return F.filter(sorted_entries, is_duplicate)["start"]

    entries = F.transform(
        starts, lambda start: F.struct(key(start).alias("key"), start.alias("start"))
    )
    return let(F.sort_array(entries), find_duplicate_starts)
