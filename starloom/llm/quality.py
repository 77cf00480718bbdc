"""Heuristic quality rules: a table of thresholds compiled into a single Spark projection.

All metrics are built-in expressions evaluated per row, with no shuffle and no Python on the
executors. The cost per document is dominated by sorting its word n-grams.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    with_struct_fields,
    split_words,
)

REPEAT_NGRAM_SIZE = 3
SYMBOL_PATTERN = "[#*$%&|<>]"

# The most common stop words in English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = """
    the be to of and a in that have it is for with as was on
    der die das und ist nicht ein eine zu den von mit sich auf für im
    le la les de des du et un une est que qui dans pour pas en
    el los las y del se por con una para no al es
    il di che è per non della
    o os do da em um uma não com
    het een van dat op te zijn
""".split()

# Maps each ratio to its (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNT_COLUMNS = frozenset(name for pair in RATIOS.values() for name in pair)


class QualityRule(NamedTuple):
    """A threshold check that passes if ``low <= measure <= high``. ``None`` bounds are ignored."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Mostly the thresholds published for MassiveText (Rae et al., 2021).
DEFAULT_RULES = (
    QualityRule("too_short", "n_words", low=50),
    QualityRule("repetitive", "repeat_word_ratio", high=0.5),
    QualityRule("odd_word_length", "mean_word_length", low=3, high=10),
    QualityRule("many_symbols", "symbol_ratio", high=0.1),
    QualityRule("few_stop_words", "stop_word_ratio", low=0.02),
    QualityRule("few_letters", "letter_word_ratio", low=0.8),
    QualityRule("shouting", "capital_ratio", high=0.5),
    QualityRule("repeated_lines", "dup_line_ratio", high=0.3),
    QualityRule("mostly_bullets", "bullet_line_ratio", high=0.9),
    QualityRule("trailing_off", "ellipsis_line_ratio", high=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Iterable[QualityRule] = DEFAULT_RULES,
    *,
    text_col: str = "text",
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate quality rules, adding the count columns, ``failed_rules`` and a ``kept`` flag.

    A rule's measure must be in ``COUNT_COLUMNS`` or ``RATIOS``. Words are split on ASCII
    whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words covered by any trigram that occurs more than once.

    Null text is treated as empty, so its counts are 0. Ratios with a zero denominator are 0. Text
    is not truncated, and thresholds are inclusive. Each input row, including duplicates, produces
    one output row. Existing columns are preserved unless a result column has the same name.
    Empty input produces empty output.
    """
    rule_results = [
        F.when(_fails_rule(rule), F.lit(rule.name))
        for rule in map(QualityRule._make, rules)
    ]
    failed_rules = F.array_compact(F.array(*rule_results).cast("array<string>"))
    # Unpack through a generator so a downstream filter does not recompute the counts per reference.
    counts = F.explode_outer(F.array(_counts(text_or_empty(text_col), stop_words)))
    return with_struct_fields(docs, counts).withColumns(
        {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0}
    )


def _fails_rule(rule: QualityRule) -> Column:
    if rule.measure in RATIOS:
        value = F.coalesce(F.try_divide(*RATIOS[rule.measure]), F.lit(0.0))
    elif rule.measure in COUNT_COLUMNS:
        value = F.col(rule.measure)
    else:
        raise ValueError(
            f"rule {rule.name!r} names an unknown measure: {rule.measure!r}"
        )
    low = float("-inf") if rule.low is None else rule.low
    high = float("inf") if rule.high is None else rule.high
    return ~value.between(low, high)


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    def count_matches(items: Column, pattern: str) -> Column:
        return F.size(F.filter(items, lambda item: item.rlike(pattern)))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_letter_words": count_matches(words, r"\p{L}"),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_matches(lines, r"\A\s*+[-*•‣◦]"),
            "n_ellipsis_lines": count_matches(lines, r"(?s)\A.*\S(?<=\.\.\.|…)\s*+\z"),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    stop_word_variants = [
        form for word in stop_words for form in (word, word.title(), word.upper())
    ]
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sort by hash to find candidates, then compare exactly."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("bigint"), 32) + start

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: F.get(starts, index + 1) - start
        )
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_NGRAM_SIZE)),
        )

    hashed_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_NGRAM_SIZE), pack_hash_and_start
    )
    candidates = _filter_repeated_keys(
        hashed_ngrams, lambda entry: F.shiftright(entry, 32)
    )
    duplicates = _filter_repeated_keys(
        F.transform(candidates, resolve_ngram), lambda entry: entry["words"]
    )
    starts = F.sort_array(F.transform(duplicates, lambda entry: entry["start"]))
    return F.when(
        F.size(words) > REPEAT_NGRAM_SIZE, let(starts, count_covered_words)
    ).otherwise(0)


def _filter_repeated_keys(entries: Column, key) -> Column:
    """Return the entries with duplicate keys. Sorting the entries must order them by key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: (key(entry) == key(F.get(sorted_entries, index - 1)))
            | (key(entry) == key(F.get(sorted_entries, index + 1))),
        )

    return let(F.sort_array(entries), keep_duplicates)
