"""Word, line and character statistics, computed with built-in Spark functions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    zeroifnull,
)

from weekbook.llm.corpus import with_columns_evaluated_once, select_text_columns

RATIO_COLUMNS = [
    "mean_word_length",
    "symbols_per_word",
    "words_per_line",
    "dup_line_share",
    "repeat_word_share",
    "capital_share",
    "digit_share",
    "stops_per_word",
]


def text_statistics(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return ``doc_id``, ``extra_columns``, five counts and the ``RATIO_COLUMNS`` for every row.

    Words are split on ASCII whitespace, and a null text has none. The counts are ``n_words``; ``word_chars``, the
    code points in words; ``n_symbols``, the characters in ``#*$%&|<>``; ``n_dup_lines``, the non-blank lines that
    duplicate an earlier line; and ``n_repeat_words``, the words covered by a trigram that occurs more than once.
    A ratio with a zero denominator is 0.
    """
    texts = select_text_columns(docs, *extra_columns)
    words = array_remove(split(regexp_replace("text", r"[\x09-\x0D]", " "), " "), "")
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Filter the text once, so the character counts below only scan a much shorter string.
    counted_chars = regexp_replace("text", "[^!-Z|]+", "")
    tokenized = with_columns_evaluated_once(
        texts, words=words, lines=lines, marks=counted_chars
    )
    counts = with_columns_evaluated_once(
        with_columns_evaluated_once(tokenized, windows=_sorted_trigrams(col("words"))),
        n_words=size("words").cast("long"),
        word_chars=length(concat_ws("", "words")).cast("long"),
        n_symbols=_count_characters("marks", "#*$%&|<>").cast("long"),
        n_dup_lines=size(_find_adjacent_duplicates(sort_array("lines"))).cast("long"),
        n_repeat_words=_count_words_in_repeated_trigrams(col("windows")).cast("long"),
    )
    ratio_operands = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "words_per_line": ("n_words", size("lines")),
        "dup_line_share": ("n_dup_lines", size("lines")),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "capital_share": (_count_characters("marks", "A-Z"), "word_chars"),
        "digit_share": (_count_characters("marks", "0-9"), "word_chars"),
        "stops_per_word": (_count_characters("marks", ".!?"), "n_words"),
    }
    ratios = {
        name: zeroifnull(try_divide(*ratio_operands[name])) for name in RATIO_COLUMNS
    }
    return counts.withColumns(ratios).drop("text", "words", "lines", "marks", "windows")


def _count_characters(column: str, char_class: str) -> Column:
    return length(regexp_replace(column, f"[^{char_class}]+", ""))


def _find_adjacent_duplicates(sorted_array: Column) -> Column:
    """Return the elements of a sorted array that equal the previous element."""
    return transform(
        array(sorted_array),
        lambda items: F.filter(items, lambda x, i: x == get(items, i - 1)),
    )[0]


def _sorted_trigrams(words: Column) -> Column:
    """Return each word trigram with its position, sorted so that duplicates are adjacent."""
    count = greatest(size(words) - 2, lit(0))
    shifted = [
        F.slice(words, start, count).alias(name)
        for start, name in enumerate(("a", "b", "c"), 1)
    ]
    return sort_array(
        arrays_zip(*shifted, F.slice(sequence(lit(0), count), 1, count).alias("place"))
    )


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def is_equal(left: Column, right: Column) -> Column:
        return (
            (left["b"] == right["b"])
            & (left["c"] == right["c"])
            & (left["a"] == right["a"])
        )

    repeated = F.filter(
        trigrams,
        lambda x, i: is_equal(x, get(trigrams, i - 1))
        | is_equal(x, get(trigrams, i + 1)),
    )
    covered_positions = transform(
        repeated["place"], lambda start: sequence(start, start + 2)
    )
    return size(array_distinct(flatten(covered_positions)))
