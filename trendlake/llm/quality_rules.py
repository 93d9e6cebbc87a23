"""Filter low-quality text using thresholds on length and on symbol, stop-word, line and repetition ratios.

The rules follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher", 2021. They
compile to one column expression, so they run as a single projection with no shuffle or Python UDF.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import expand_struct, bind_once
from trendlake.llm.frames import sanitise_text
from trendlake.llm.words import NOT_SPACE, STOP_WORDS, extract_words

REPEAT_WINDOW = 8


class QualityRule(NamedTuple):
    """Inclusive bounds `low` and `high` on `count`, divided by `per` if given.

    `count` and `per` name fields of `compute_text_metrics`. A ratio with a zero denominator, such as symbols per word
    in a text without words, never violates a rule.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


# Baseline for any corpus: reject fragments and highly repetitive texts.
BASE_RULES = (
    QualityRule("too_short", "n_words", low=20),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", high=0.3),
)

PROSE_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", low=2, high=12),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.1),
    QualityRule("exclamations", "n_exclamations", per="n_words", high=0.25),
    QualityRule("few_letters", "n_letter_words", per="n_words", low=0.6),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", low=0.03),
    QualityRule("stutter", "n_echo_words", per="n_words", high=0.2),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", high=0.6),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def _hash_windows(words: Column, width: int) -> Column:
    """Compute a 64-bit hash of each sliding window of `width` words (a power of two) from the hashes of its halves."""
    if width == 1:
        return words

    def combine_halves(halves: Column) -> Column:
        second_halves = F.slice(halves, width // 2 + 1, F.size(halves))
        return F.transform(
            second_halves,
            lambda second_half, start: F.xxhash64(halves[start], second_half),
        )

    return bind_once(_hash_windows(words, width // 2), combine_halves)


def _find_repeat_starts(windows: Column) -> Column:
    """Return the start positions of duplicated windows in ascending order. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(ordered, index - 1)["window"], F.get(ordered, index + 1)["window"]
            )

        return F.sort_array(F.filter(ordered, is_duplicate)["start"])

    indexed = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    return bind_once(F.sort_array(indexed), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted `starts`, excluding each window's overlap with the next."""
    lengths = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    def count_from_windows(windows: Column) -> Column:
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(
            bind_once(_find_repeat_starts(windows), _count_covered_words)
        )

    return bind_once(_hash_windows(words, REPEAT_WINDOW), count_from_windows)


def compute_text_metrics(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of the metrics that rules can reference. Words are delimited by ASCII whitespace.

    Fields:
        n_words, word_chars: Counts of words and of the code points in them.
        n_symbols, n_exclamations: Counts of the characters `#*$%&|<>` and of exclamation marks.
        n_repeat_words: Count of words in any duplicated eight-word window, including its first occurrence.
        n_letter_words, n_stop_words, n_echo_words: Counts of words that contain a letter, that match `stop_words` in
            lower, upper or capitalised form, and that repeat the previous word.
        n_lines: Count of non-blank lines.
        n_dup_lines, n_bullet_lines, n_ellipsis_lines: Counts of non-blank lines that duplicate an earlier line, that
            start with a bullet, and that end with an ellipsis.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
            "n_repeat_words": _count_repeated_words(words),
            "n_letter_words": F.regexp_count(text, F.lit(rf"\p{{L}}{NOT_SPACE}*")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(*stop_word_forms))
            ),
            "n_echo_words": F.size(
                F.filter(words, lambda word, index: word == F.get(words, index - 1))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦▪]"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    text = F.coalesce(text, F.lit(""))
    stop_word_forms = sorted(
        {
            form
            for word in stop_words
            for form in (word.lower(), word.capitalize(), word.upper())
        }
    )
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return bind_once(
        extract_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def broken_rules(metrics: Column, rules: Sequence[QualityRule]) -> Column:
    """Return the names of the rules violated by a `compute_text_metrics` struct, in the order of `rules`."""

    def get_name_if_violated(rule: QualityRule) -> Column:
        value = (
            F.try_divide(metrics[rule.count], metrics[rule.per])
            if rule.per
            else metrics[rule.count]
        )
        return F.when((value < F.lit(rule.low)) | (value > F.lit(rule.high)), rule.name)

    return F.array_compact(
        F.array(*map(get_name_if_violated, rules)).cast("array<string>")
    )


def _evaluate_rules(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def add_violations(metrics: Column) -> Column:
        return metrics.withField("broken_rules", broken_rules(metrics, rules))

    return bind_once(compute_text_metrics(sanitise_text(), stop_words), add_violations)


def build_quality_report(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, `compute_text_metrics` fields, `broken_rules`, and `kept` (true if all rules pass).

    All metrics are 0 for a null or empty text, so it fails as too short. Duplicate rows get the same result, thresholds
    are inclusive, and no default rule sets a maximum text length. Other columns are ignored.
    """
    report = expand_struct(
        docs.select("doc_id", _evaluate_rules(rules, stop_words).alias("verdict")),
        "verdict",
    )
    return report.withColumn("kept", F.size("broken_rules") == 0)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `build_quality_report` marks as `kept`, with all columns unchanged."""
    return docs.filter(F.size(_evaluate_rules(rules, stop_words)["broken_rules"]) == 0)
