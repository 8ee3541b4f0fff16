"""Quality rules: a table of thresholds, compiled into one expression of built-in functions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from slipwatch.llm.corpus import doc_id
from slipwatch.llm.text import (
    WHITE_SPACE,
    count_characters,
    count_covered_words,
    let,
    to_regex_class,
    merge_spans,
    null_to_empty,
    extract_words,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# The commonest function words of each language.
STOP_WORDS = {
    "en": "a an and are as at be by for from have in is it not of on or that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au ce dans de des du en est et il la le les ne par pas pour que qui sur un une",
    "es": "a al con de del el en es la las lo los no para por que se su un una y",
}
ALL_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).split())


@dataclass(frozen=True)
class QualityRule:
    """A text of at least ``from_words`` words fails if its measure is outside these bounds."""

    measure: str
    at_least: float = 0.0
    at_most: float = float("inf")
    from_words: int = 0


DEFAULT_RULES = (
    QualityRule("n_words", at_least=20),
    QualityRule("mean_word_length", at_least=2, at_most=15),
    QualityRule("symbols_per_word", at_most=0.25),
    QualityRule("exclamations_per_word", at_most=0.5),
    QualityRule("stop_word_share", at_least=0.02, from_words=50),
    QualityRule("repeated_word_share", at_most=0.3),
    QualityRule("doubled_word_share", at_most=0.5),
    QualityRule("repeated_line_share", at_most=0.5),
    QualityRule("bullet_line_share", at_most=0.9, from_words=50),
    QualityRule("ellipsis_line_share", at_most=0.5, from_words=50),
    QualityRule("words_per_line", at_least=3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Each row's ``doc_id`` with the fields of its ``verdict``. Nothing is shuffled."""
    judged = docs.select(
        doc_id(), evaluate_rules(col("text"), rules, stop_words).alias("verdict")
    )
    return judged.select("doc_id", "verdict.*")


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """The rows that break no rule, with all their columns. Each row is judged on its own."""
    return docs.filter(evaluate_rules(col("text"), rules, stop_words)["kept"])


def evaluate_rules(
    text: Column,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = ALL_STOP_WORDS,
) -> Column:
    """A struct of the text's counts, the measures of its ``failed_rules``, and ``kept``.

    Words are divided by ASCII white space, and lines count only if they hold a word. A measure that
    equals its bound passes. A null text is empty, and its counts and ratios are all 0.
    """

    def judge(counts: Column) -> Column:
        measures = _compute_metrics(counts)
        if unknown := {rule.measure for rule in rules} - set(measures):
            raise ValueError(
                f"Unknown measures {sorted(unknown)}; choose from {list(measures)}"
            )
        failures = [
            when(
                (counts["n_words"] >= rule.from_words)
                & ~measures[rule.measure].between(rule.at_least, rule.at_most),
                rule.measure,
            )
            for rule in rules
        ]
        return let(
            array_compact(array(*failures).cast("array<string>")),
            lambda failed: counts.withField("failed_rules", failed).withField(
                "kept", size(failed) == 0
            ),
        )

    text = null_to_empty(text)
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{to_regex_class(WHITE_SPACE)}]")
    )
    parts = struct(extract_words(text).alias("words"), lines.alias("lines"))
    return let(
        let(
            parts,
            lambda of: _compute_counts(text, of["words"], of["lines"], stop_words),
        ),
        judge,
    )


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    spellings = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def lines_like(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_characters(text, SYMBOLS),
        "n_exclamations": count_characters(text, "!"),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
        "n_repeat_words": _count_repeated_words(words),
        "n_doubled_words": size(
            F.filter(words, lambda word, at: word == get(words, at - 1))
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": lines_like(r"^\s*[-*•]\s"),
        "n_ellipsis_lines": lines_like(r"[.…](?<=\.\.\.|…)\s*\z"),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _compute_metrics(counts: Column) -> dict[str, Column]:
    def ratio(part: str, whole: str) -> Column:
        return counts[part] / greatest(counts[whole], lit(1))

    return {
        "n_words": counts["n_words"],
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "stop_word_share": ratio("n_stop_words", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "doubled_word_share": ratio("n_doubled_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "bullet_line_share": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_share": ratio("n_ellipsis_lines", "n_lines"),
        "words_per_line": ratio("n_words", "n_lines"),
    }


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``REPEAT_WINDOW`` words that occur more than once."""

    def covered(ordered: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            before, after = (get(ordered, index + step)["window"] for step in (-1, 1))
            return (entry["window"] == before) | (entry["window"] == after)

        starts = sort_array(F.filter(ordered, has_twin)["start"])
        return count_covered_words(merge_spans(starts, REPEAT_WINDOW))

    def count(windows: Column) -> Column:
        entries = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        any_repeat = size(array_distinct(windows)) < size(windows)
        return when(any_repeat, let(sort_array(entries), covered)).otherwise(0)

    windows = transform(
        sequence(lit(1), size(words) - (REPEAT_WINDOW - 1)),
        lambda first: concat_ws(" ", F.slice(words, first, REPEAT_WINDOW)),
    )
    return when(size(words) > REPEAT_WINDOW, let(windows, count)).otherwise(0)
