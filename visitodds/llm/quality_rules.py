"""Rule-based text quality: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from visitodds.llm.expressions import bind, text_or_empty, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS_PATTERN = r"[#*$%&|<>]+"
BULLET_LINE_PATTERN = r"^[ \t]*[-*•‣◦][ \t]"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)[ \t\r]*\z"
WINDOW_WORDS = 5

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was with as on be by this are from at".split(),
    *"der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    *"de la le et les des en un du une que est pour qui dans par pas au sur avec".split(),
    *"de la que el en y los del se las por un para con no una su es al lo".split(),
)


@dataclass(frozen=True)
class Rule:
    """A text of at least ``min_words`` words fails if ``count``, divided by ``per`` if given, is outside the bounds.

    Both name columns of ``COUNTS``. A value on a bound passes, and so does a ratio whose divisor is zero.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    min_words: int = 0


BASE_RULES = (
    Rule("too_short", "n_words", at_least=10),
    Rule("repeated_passages", "n_repeat_words", "n_words", at_most=0.2),
)
DEFAULT_RULES = (
    Rule("word_length", "word_chars", "n_words", at_least=2, at_most=15),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("capitals", "n_capitals", "word_chars", at_most=0.5),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.02, min_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9, min_words=50),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3, min_words=50),
)
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Every row with the ``COUNTS`` of its whole ``text``, ``base_failed``, ``kept`` and the names in ``failed_rules``.

    ``BASE_RULES`` always apply, and a text is kept if it fails no rule at all. Words are split at ASCII white space,
    and only lines with a word count. ``n_repeat_words`` counts the words inside any five-word window that occurs twice.
    Stop words count as given or capitalised; pass those of your languages. A null text counts as empty and is too
    short. Columns with these names are replaced. No other column is read, so nulls there and repeated rows pass
    through, and no rows give no rows.
    """
    unknown = {name for rule in rules for name in (rule.count, rule.per)} - {
        None,
        *COUNT_COLUMNS,
    }
    if unknown:
        raise ValueError(
            f"Rules can only use {', '.join(COUNT_COLUMNS)}; not {', '.join(sorted(unknown))}."
        )
    counts = bind(text_or_empty(), lambda text: _compute_counts(text, stop_words))
    return with_struct_fields(
        docs, bind(counts, lambda counted: _evaluate_rules(counted, rules))
    )


def filter_by_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that ``apply_quality_rules`` keeps, with all their columns unchanged."""
    wrapped = docs.select("text", struct("*").alias("row"))
    return (
        apply_quality_rules(wrapped, rules, stop_words).filter("kept").select("row.*")
    )


def _evaluate_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    def failed(table: Sequence[Rule]) -> Column:
        return array_compact(
            array(*(when(_violates_rule(counts, rule), rule.name) for rule in table))
        )

    failures = failed([*BASE_RULES, *rules])
    return struct(
        *(counts[name].alias(name) for name in COUNT_COLUMNS),
        (size(failed(BASE_RULES)) > 0).alias("base_failed"),
        (size(failures) == 0).alias("kept"),
        failures.alias("failed_rules"),
    )


def _violates_rule(counts: Column, rule: Rule) -> Column:
    """True if the rule is broken. An absent bound or ratio makes its comparison null, which is not true."""
    value = (
        try_divide(counts[rule.count], counts[rule.per])
        if rule.per
        else counts[rule.count]
    )
    return (counts["n_words"] >= rule.min_words) & (
        (value < lit(rule.at_least)) | (value > lit(rule.at_most))
    )


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    spellings = sorted({*stop_words, *(word.capitalize() for word in stop_words)})

    def characters_in(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))

    def count(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": characters_in(SYMBOLS_PATTERN),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": characters_in(r"\p{Lu}+"),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(struct(words.alias("words"), lines.alias("lines")), count)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once. Windows are compared as text, not by hash."""

    def window(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + position] for position in range(WINDOW_WORDS))
        )

    def covered(windows: Column) -> Column:
        has_repeats = size(array_distinct(windows)) < size(windows)
        return when(
            has_repeats, bind(_find_repeated_positions(windows), _count_covered_words)
        ).otherwise(0)

    windows = transform(sequence(lit(0), size(words) - WINDOW_WORDS), window)
    return when(size(words) > WINDOW_WORDS, bind(windows, covered)).otherwise(0)


def _find_repeated_positions(values: Column) -> Column:
    """The ascending positions of the values that occur more than once; sorting puts those next to each other."""

    def with_twin(ordered: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            before = get(ordered, index - 1)
            after = get(ordered, index + 1)
            return (entry["value"] == before["value"]) | (
                entry["value"] == after["value"]
            )

        return sort_array(F.filter(ordered, has_twin)["position"])

    entries = transform(
        values,
        lambda value, position: struct(
            value.alias("value"), position.alias("position")
        ),
    )
    return bind(sort_array(entries), with_twin)


def _count_covered_words(starts: Column) -> Column:
    """Each window adds the words up to the next one's start, and the last adds all of its own."""
    added = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(WINDOW_WORDS)),
    )
    return aggregate(added, lit(0), lambda total, words: total + words)
