"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

The measures follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from quotemill.llm.columns import WORD_PATTERN, columns_except, let, split_words


class QualityRule(NamedTuple):
    """A document passes if ``count / per`` lies from ``least`` to ``most``, both included."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


RULES = (
    QualityRule("length", "n_words", least=50),
    QualityRule("repetition", "n_repeat_words", "n_words", most=0.5),
    QualityRule("word_length", "word_chars", "n_words", least=2.5, most=12),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("letters", "n_letters", "word_chars", least=0.6),
    QualityRule("capitals", "n_capitals", "n_letters", most=0.5),
    QualityRule("stop_words", "n_stop_words", "n_words", least=0.04),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)

# The commonest function words of English, French, German and Spanish, a line for each.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on or that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las los no para por se su una y
""".split()


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts, the names of its ``failed_rules``, and ``kept`` if there are none.

    ``word_chars`` counts the code points in words. Lines end at a line feed and count if they hold
    a word; ``n_dup_lines`` are equal to an earlier one. ``n_repeat_words`` lie in a three-word
    window that the text holds more than once, its first occurrence included.

    A null or empty text counts zero throughout, and a ratio of zero to zero passes, so it fails by
    length alone. A value on a threshold passes. Texts of any length are measured whole. Each row is
    judged alone, so repeated rows and null ids do not matter, and an empty table stays empty.
    Input columns named like a result are replaced.
    """
    text = coalesce(docs["text"], lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = struct(
        text.alias("text"), split_words(text).alias("words"), lines.alias("lines")
    )
    names = list(_build_count_columns(parts, stop_words))

    def measure(bound: Column) -> Column:
        counts = _build_count_columns(bound, stop_words).items()
        return struct(*(count.cast("long").alias(name) for name, count in counts))

    def decide(counts: Column) -> Column:
        failures = [when(~_passes_rule(rule, counts), rule.name) for rule in rules]
        failed = array_compact(array(*failures).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    verdict = inline(array(let(let(parts, measure), decide)))
    return docs.select(*columns_except(docs, [*names, "failed_rules", "kept"]), verdict)


def _passes_rule(rule: QualityRule, counts: Column) -> Column:
    """Compare in decimals and without dividing, so that a value on the threshold is exact."""
    count = counts[rule.count]
    per = counts[rule.per] if rule.per else lit(1)
    passes = lit(True)
    if rule.least is not None:
        passes &= count >= per * lit(rule.least).cast("decimal(17, 6)")
    if rule.most is not None:
        passes &= count <= per * lit(rule.most).cast("decimal(17, 6)")
    return passes


def _build_count_columns(parts: Column, stop_words: Sequence[str]) -> dict[str, Column]:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    spellings = sorted(
        {form for word in stop_words for form in (word, word.title(), word.upper())}
    )

    def characters(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{pattern}+", ""))

    def lines_like(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    return {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": characters("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_letters": characters(r"[\p{L}\p{M}]"),
        "n_capitals": characters(r"\p{Lu}"),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
        "n_lines": size(lines),
        "n_bullet_lines": lines_like(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": lines_like(r"(\.\.\.|…)\s*+\z"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated three-word windows. Sorting puts equal windows side by side."""
    firsts = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    placed = transform(
        firsts, lambda w, i: concat_ws(" ", w, words[i + 1], words[i + 2], i)
    )

    def repeated(entries: Column) -> Column:
        def beside_their_like(windows: Column) -> Column:
            return F.filter(
                entries,
                lambda _, i: windows[i].isin(get(windows, i - 1), get(windows, i + 1)),
            )

        return let(
            transform(entries, lambda e: substring_index(e, " ", 3)), beside_their_like
        )

    starts = transform(
        let(sort_array(placed), repeated),
        lambda e: substring_index(e, " ", -1).cast("int"),
    )
    covered = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(covered))
