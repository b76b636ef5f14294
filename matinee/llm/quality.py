"""Quality rules: a table of thresholds, compiled into one expression of built-in functions.

Nothing is shuffled and no Python runs on the executors. Every row is judged by its own text, so
ids, repeated rows and other columns play no part. A null text counts as empty: all its measures
are 0. The cost of a text grows as n log n with its words.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.expressions import WORD_PATTERN, let, text_or_empty, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# The commonest function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for on was with as be by at this are from or have not",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas ne plus avec",
    "es": "de la que el en y los se del las un por con no una su para es al lo como más",
}


@dataclass(frozen=True)
class QualityRule:
    """A text passes if the named field of :func:`measures` lies within the inclusive bounds."""

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")


PROSE_RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("repeat_word_share", at_most=0.5),
    QualityRule("mean_word_length", at_least=3, at_most=12),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("stop_word_share", at_least=0.02),
    QualityRule("capital_share", at_most=0.4),
    QualityRule("dup_line_share", at_most=0.5),
    QualityRule("words_per_line", at_least=3),
)


def with_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = PROSE_RULES
) -> DataFrame:
    """Add the struct ``quality`` of :func:`verdict`, in place of any column of that name."""
    return docs.withColumn("quality", evaluate_quality(text_or_empty(), rules))


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = PROSE_RULES
) -> DataFrame:
    """The rows that pass every rule, unchanged."""
    return docs.filter(evaluate_quality(text_or_empty(), rules)["kept"])


def evaluate_quality(text: Column, rules: Sequence[QualityRule]) -> Column:
    """The :func:`measures` of a text, the names of its ``failed_rules``, and if it is ``kept``."""

    def judge(measured: Column) -> Column:
        broken = [
            F.when(
                ~measured[rule.measure].between(rule.at_least, rule.at_most),
                rule.measure,
            )
            for rule in rules
        ]
        failed = F.array_compact(F.array(*broken).cast("array<string>"))
        return measured.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return let(measures(text), judge)


def measures(text: Column) -> Column:
    """A struct of a text's counts and their ratios. A ratio with nothing to divide by is 0.

    Only lines that hold a word count, and ``n_dup_lines`` of them equal an earlier one.
    ``n_repeat_words`` are the words inside any three-word window that occurs more than once.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = F.struct(split_words(text).alias("words"), lines.alias("lines"))
    return let(
        let(parts, lambda cut: _text_counts(text, cut["words"], cut["lines"])),
        _with_ratios,
    )


def _text_counts(text: Column, words: Column, lines: Column) -> Column:
    stop_words = sorted(
        {word for listed in STOP_WORDS.values() for word in listed.split()}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(stop_words))
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _with_ratios(counts: Column) -> Column:
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "stop_word_share": ("n_stop_words", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "words_per_line": ("n_words", "n_lines"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
    }
    measured = counts
    for name, (part, whole) in ratios.items():
        measured = measured.withField(
            name, counts[part] / F.greatest(counts[whole], F.lit(1))
        )
    return measured


def _count_repeated_words(words: Column) -> Column:
    """Windows are sorted by a short hash, and only those that share one are compared as words."""

    def window_at(start: Column) -> list[Column]:
        return [words[start + step] for step in range(REPEAT_WINDOW)]

    def hashed(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window_at(start)), 32).bitwiseOR(start)

    def spelled_out(entry: Column) -> Column:
        start = entry.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window_at(start)).alias("phrase"), start.alias("start")
        )

    entries = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hashed)
    suspects = F.transform(
        _filter_duplicate_keys(entries, lambda entry: F.shiftright(entry, 32)),
        spelled_out,
    )
    starts = _filter_duplicate_keys(suspects, lambda window: window["phrase"])["start"]
    covered = F.transform(
        starts, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
    )
    n_covered = F.size(F.array_distinct(F.flatten(covered)))
    return F.when(F.size(words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries whose ``key``, which leads their sort order, another entry has too."""

    def beside_an_equal(in_order: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before, after = (key(F.get(in_order, place + step)) for step in (-1, 1))
            return (key(entry) == before) | (key(entry) == after)

        return F.filter(in_order, has_twin)

    return let(F.sort_array(entries), beside_an_equal)
