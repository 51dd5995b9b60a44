"""Quality rules for whole texts, line by line first, as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture, as a pattern for lower-case lines. They must make up a third of a line, so prose may hold them.
BOILERPLATE = (r"\b(all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|accept (all )?cookies|"
               r"enable javascript|sign (in|up)|log ?in|subscribe to|share (this|on)|read more|click here|back to top)\b")
#: Marks that end a sentence: Latin, Chinese and Japanese, Devanagari, Arabic, Urdu, Ethiopic, Burmese, Armenian.
SENTENCE_MARKS = r".!?\u2026\u3002\uFF01\uFF1F\u0964\u0965\u061F\u06D4\u1362\u104B\u0589"
#: A line of at least so many words without any sentence mark is a list, not prose.
LONG_LINE = 60


def _sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


#: The figures of a line that the rules look at.
_LINE = r"""transform(split(_text, '\n'), x -> struct(
    x as line, x rlike '[^ \\x09-\\x0D]' as filled, length(x) as size,
    1 + length(x) - length(replace(x, ' ', '')) as words, length(x) - length(replace(x, '|', '')) as bars,
    length(x) - length(regexp_replace(x, '[#*$%&<>]', '')) as marks))"""
#: Whether a line breaks a rule.
_FAILING = rf"""x.filled and (2 * x.marks > x.words or x.bars >= 3 and 4 * x.bars > x.words
    or x.words >= {LONG_LINE} and not x.line rlike '[{SENTENCE_MARKS}]'
    or x.size < 200 and lower(x.line) rlike {_sql(BOILERPLATE)}
       and x.size <= 3 * (x.size - length(regexp_replace(lower(x.line), {_sql(BOILERPLATE)}, ''))))"""


def _once(df: DataFrame, **columns: str) -> DataFrame:
    """Add columns that are computed once per row, however often later expressions use them.

    Spark may copy the expression of a plain column into each use of it, also
    into every step of a loop over an array. It doesn't copy a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*(F.expr(e).alias(name) for name, e in columns.items())))))


def judge_documents(documents: DataFrame, least_words: int = 50, most_repeated: int = 50, most_lost: int = 50) -> DataFrame:
    """Add quality figures and the column ``kept`` to documents.

    ``documents`` needs text; its other columns stay, and columns of the same
    names as new ones are replaced. clean_text is the text without the lines that
    break a rule for symbols, navigation, punctuation or boilerplate; all other
    figures describe the whole text. A document is kept unless more than
    ``most_lost`` percent of its characters are in such lines, it has fewer than
    ``least_words`` words, or more than ``most_repeated`` percent of its words lie
    in three-word runs that occur again in it. Words are runs without white space. A null or empty text has no words and isn't kept.

    New columns: clean_text (null for a null text), n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words (long), base_failed and kept (boolean).
    """
    new = ("clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    own = [c for c in documents.columns if c not in new]
    df = documents.select(*own).withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    df = _once(df, _words=r"array_remove(split(_text, '[ \\x09-\\x0D]+'), '')", _every=_LINE)
    df = _once(df, _failing=f"transform(_every, x -> {_FAILING})", _lines="filter(_every, x -> x.filled)")
    df = _once(df, _runs="if(size(_words) < 3, cast(array() as array<long>), transform(sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])))")
    # only texts in which some run occurs twice are looked at more closely
    df = _once(df, _sorted="if(size(array_distinct(_runs)) = size(_runs), null, sort_array(transform(_runs, (h, i) -> struct(h as h, i as i))))")
    df = _once(df, _again="sort_array(transform(filter(_sorted, (x, j) -> x.h <=> get(_sorted, j - 1).h or x.h <=> get(_sorted, j + 1).h), x -> x.i))")
    df = _once(
        df, n_words="cast(size(_words) as long)", word_chars="cast(length(array_join(_words, '')) as long)",
        n_symbols=f"cast(length(_text) - length(regexp_replace(_text, '[{SYMBOLS}]', '')) as long)",
        n_dup_lines="cast(size(_lines) - size(array_distinct(transform(_lines, x -> x.line))) as long)",
        n_repeat_words="coalesce(aggregate(transform(_again, (x, j) -> least(3, coalesce(get(_again, j + 1) - x, 3))), 0L, (n, x) -> n + x), 0L)",
        _lost="aggregate(zip_with(_every, _failing, (x, f) -> if(f, x.size, 0)), 0L, (n, x) -> n + x)", _whole="aggregate(_lines, 0L, (n, x) -> n + x.size)")
    failed = F.expr(f"n_words < {least_words} or 100 * n_repeat_words > {most_repeated} * n_words")
    clean = "if(_lost = 0, cast(text as string), array_join(transform(filter(_every, (x, i) -> not _failing[i]), x -> x.line), '\n'))"
    return (df.withColumn("clean_text", F.expr(clean)).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.expr(f"100 * _lost <= {most_lost} * _whole"))
            .drop("_text", "_words", "_every", "_failing", "_lines", "_runs", "_sorted", "_again", "_lost", "_whole"))
