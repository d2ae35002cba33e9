"""Counts that describe the form of a text, in built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

REPEAT_WINDOW = 8

_WORD = r"[^\x20\x09-\x0D]+"


def text_statistics(text: Column) -> Column:
    """A struct of counts for a text that is not null. Words are split at ASCII white space, and lines at ``\\n``.

    - ``n_words``, ``n_distinct_words``, and ``word_chars``, the code points in words;
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``, and ``n_non_letters`` within words;
    - ``n_lines`` that have a word, and ``n_dup_lines`` of them that equal an earlier line;
    - ``n_repeat_words``: the words in windows of ``REPEAT_WINDOW`` words that occur twice or more, the first included.
    """

    def of_text(text: Column) -> Column:
        def matching(pattern: str) -> Column:
            return F.regexp_count(text, F.lit(pattern))

        def counted(words: Column, lines: Column) -> Column:
            counts = {
                "n_words": F.size(words),
                "n_distinct_words": F.size(F.array_distinct(words)),
                "word_chars": F.length(F.array_join(words, "")),
                "n_symbols": matching(r"[#*$%&|<>]"),
                "n_capitals": matching(r"\p{Lu}"),
                "n_non_letters": matching(r"[^\p{L}\x20\x09-\x0D\p{M}]"),
                "n_lines": F.size(lines),
                "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
                "n_repeat_words": _count_repeated_words(words),
            }
            return F.struct(
                *(value.cast("long").alias(name) for name, value in counts.items())
            )

        words = F.regexp_extract_all(text, F.lit(_WORD), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
        return _let(
            words, lambda words: _let(lines, lambda lines: counted(words, lines))
        )

    return _let(text, of_text)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once even where the body uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Hashes clear most texts cheaply. For the others, sorting the windows brings the equal ones together."""
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)

    def window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def with_twins(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["words"].isin(
                F.get(ordered, at - 1)["words"], F.get(ordered, at + 1)["words"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(repeats: Column) -> Column:
        gains = F.transform(
            repeats,
            lambda start, at: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(repeats, at - 1)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    hashes = F.transform(starts, lambda start: F.xxhash64(window(start)))
    windows = F.transform(
        starts,
        lambda at: F.struct(
            F.array_join(window(at), " ").alias("words"), at.alias("start")
        ),
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(_let(_let(F.sort_array(windows), with_twins), covered))
    )
