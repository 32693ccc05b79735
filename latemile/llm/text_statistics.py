"""Spark expressions that count the characters, lines and repeated words in a text."""

from functools import reduce
from itertools import pairwise
from operator import and_
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from latemile.llm.documents import (
    WHITESPACE_CHARS,
    with_columns_once,
    non_blank_lines,
    text_or_empty,
    split_on_whitespace,
)

# Each character belongs to exactly one class. Caseless letters count as lowercase, and "symbol" is the catch-all.
CHARACTER_CLASSES = ("lower", "blank", "upper", "digit", "punctuation", "symbol")
_CHARACTER_CLASS_PATTERNS = {
    "lower": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "upper": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "punctuation": r""".,;:!?'"()\-¿¡«»‘-„–—…、。，！？""",
    "marks": r"#*$%\&|<>",
}


def with_text_counts(df: DataFrame) -> DataFrame:
    """Replace `text` with a `words` array and the following counts. Null text is treated as empty.

    n_chars, n_words, word_chars: characters, words, and non-whitespace characters.
    n_symbols: occurrences of the characters #*$%&|<>.
    n_lines, n_dup_lines: non-blank lines, and those that duplicate an earlier line.
    classes: the number of characters in each of the CHARACTER_CLASSES.
    """
    text = text_or_empty()
    # Prose is mostly a-z and whitespace. Strip those first so the per-class regexes scan a much shorter string.
    remaining_text = regexp_replace(text, f"[{ascii_lowercase}{WHITESPACE_CHARS}]+", "")
    parsed_df = df.withColumns(
        {
            "words": split_on_whitespace(text),
            "lines": non_blank_lines(text),
            "rest": remaining_text,
        }
    )
    for name, pattern in _CHARACTER_CLASS_PATTERNS.items():
        parsed_df = parsed_df.withColumn(
            "rest", regexp_replace("rest", f"[{pattern}]+", "")
        )
        parsed_df = parsed_df.withColumn(f"without_{name}", length("rest").cast("long"))
    counts = {
        "n_chars": length(text),
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    counts_df = parsed_df.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    remaining_lengths = map(
        col,
        [
            "n_chars",
            "word_chars",
            *(f"without_{name}" for name in _CHARACTER_CLASS_PATTERNS),
        ],
    )
    blank, lower, upper, digit, punctuation, marks = (
        before - after for before, after in pairwise(remaining_lengths)
    )
    class_counts = array(
        lower, blank, upper, digit, punctuation, "without_punctuation"
    ).alias("classes")
    return counts_df.select(
        *df.drop("text").columns,
        "words",
        *counts,
        marks.alias("n_symbols"),
        class_counts,
    )


def with_repeated_words(df: DataFrame, ngram_size: int = 3) -> DataFrame:
    """Add n_repeat_words, the number of `words` covered by an n-gram of `ngram_size` words that occurs more than once.

    Sorting makes duplicate n-grams adjacent, so the cost is O(n log n) in the length of the text.
    """
    num_ngrams = greatest(size("words") - (ngram_size - 1), lit(0))
    word_fields = [f"word_{offset}" for offset in range(ngram_size)]
    shifted_words = (
        F.slice("words", offset + 1, num_ngrams).alias(field)
        for offset, field in enumerate(word_fields)
    )
    ngrams = sort_array(
        arrays_zip(*shifted_words, sequence(lit(1), num_ngrams).alias("start"))
    )

    def get_starts_if_equal(left: Column, right: Column) -> Column:
        # Compare the last word first, since that is where adjacent sorted n-grams usually differ.
        is_equal = reduce(
            and_, (left[field] == right[field] for field in reversed(word_fields))
        )
        return when(is_equal, array(left["start"], right["start"])).otherwise(array())

    def shift_starts(offset: int) -> Column:
        return transform("starts", lambda start: start + offset)

    paired_df = with_columns_once(
        df.withColumn("windows", ngrams), following=F.slice("windows", 2, num_ngrams)
    )
    starts = array_distinct(
        flatten(zip_with("windows", "following", get_starts_if_equal))
    )
    starts_df = paired_df.withColumn("starts", starts)
    covered_positions = array_distinct(
        concat("starts", *map(shift_starts, range(1, ngram_size)))
    )
    return starts_df.select(
        *df.columns, size(covered_positions).cast("long").alias("n_repeat_words")
    )
