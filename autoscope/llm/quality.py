"""Line-first quality cleaning of documents.

Every line is judged by punctuation, navigation and boilerplate rules. Lines
that fail are removed, and a document that loses too many of its words that
way is rejected. Documents that are too short or repeat themselves too much
are rejected before that.

All work is done with built-in expressions inside one pass over the rows: no
shuffle, so neither a frequent source nor a frequent line can slow a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

# A word that ends in a run of marks, as in "GREAT!!" or "price$$$".
MARK_RUN = r"[!?*#$%&~=_+]{2,}(?=[\x20\x09-\x0D]|$)"
# Separators between the entries of a menu or a breadcrumb.
SEPARATOR = r"(?:^|[\x20\x09-\x0D])[|»›>·•](?=[\x20\x09-\x0D]|$)"
# A line that ends as a sentence, quotation or list introduction does.
SENTENCE_END = r"[.!?…:;。！？][\"'”’»)\]]*[\x20\x09-\x0D]*$"
FEW_WORDS = r"^[\x20\x09-\x0D]*[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)?[\x20\x09-\x0D]*$"
# Phrases of page furniture; they count only in short lines.
BOILERPLATE = (
    r"(?i)all rights reserved|privacy policy|terms of (?:use|service)|cookie|javascript|sign (?:in|up)\b|log ?in\b"
    r"|subscribe|newsletter|click here|read more|share (?:this|on)|back to top|skip to (?:main )?content|powered by"
)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def line_fails(line: Column) -> Column:
    """Whether one line breaks a rule.

    * navigation: three or more separators, at least one for every six words;
    * punctuation: a mark run after at least every fourth word, or a line of
      one or two words that does not end as a sentence;
    * boilerplate: a phrase of page furniture in a line of at most 120
      characters.

    Conditions stand in the order of their cost, and words are only counted
    in lines that already have marks or separators.
    """
    return (
        ((F.length(line) <= 120) & (line.rlike(BOILERPLATE) | (line.rlike(FEW_WORDS) & ~line.rlike(SENTENCE_END))))
        | (line.rlike(SEPARATOR) & (_count(line, SEPARATOR) >= 3) & (_count(line, SEPARATOR) * 6 >= _count(line, WORD)))
        | (line.rlike(MARK_RUN) & (_count(line, MARK_RUN) * 4 >= F.greatest(_count(line, WORD), F.lit(4))))
    )


def _repeated_words(starts: Column) -> Column:
    """Words covered by the three-word windows that begin at ``starts``, merged from left to right."""
    return F.aggregate(
        F.sort_array(starts),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda acc, start: F.struct(
            (acc["n"] + start + 3 - F.greatest(start, acc["end"])).cast("long").alias("n"), (start + 3).alias("end")
        ),
        lambda acc: acc["n"],
    )


def clean_documents(
    docs: DataFrame,
    text_col: str = "text",
    *,
    min_words: int = 50,
    max_repeated: float = 0.5,
    max_lost: float = 0.5,
) -> DataFrame:
    """``docs`` with word statistics, the cleaned text and the verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``clean_text``, ``lost_words`` and
    ``kept``; columns of ``docs`` with these names are replaced. A null text
    counts as one without words: it fails, and its clean text is empty. An
    empty table gives an empty table; equal rows get equal results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.trim(text, F.lit(" \t\n\x0b\f\r"))
    out = docs.withColumn(
        "_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE, -1))
    ).withColumn("_lines", F.filter(F.split(text, "\n", -1), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")))
    words = F.col("_words")
    out = out.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        }
    )
    # Sorted, equal windows are neighbours, by place.
    out = out.withColumn(
        "_windows",
        F.sort_array(
            F.slice(
                F.transform(
                    words,
                    lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("place")),
                ),
                F.lit(1),
                F.greatest(F.size(words) - 2, F.lit(0)),
            )
        ),
    )
    windows = F.col("_windows")
    twin = lambda x, i: F.coalesce(x["hash"] == F.get(windows, i)["hash"], F.lit(False))
    out = out.withColumn(
        "_starts", F.transform(F.filter(windows, lambda x, i: twin(x, i + 1) | twin(x, i - 1)), lambda x: x["place"])
    ).withColumn("_fails", F.transform("_lines", line_fails))
    lines, fails = F.col("_lines"), F.col("_fails")
    lost = F.array_join(F.filter(lines, lambda x, i: F.get(fails, i)), "\n")
    out = out.withColumns(
        {
            "n_repeat_words": _repeated_words(F.col("_starts")),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "clean_text": F.array_join(F.filter(lines, lambda x, i: ~F.get(fails, i)), "\n"),
            "lost_words": F.when(F.array_contains(fails, True), _count(lost, WORD)).otherwise(0).cast("long"),
        }
    ).drop("_words", "_lines", "_starts", "_fails", "_windows")
    n_words = F.col("n_words")
    return out.withColumn(
        "base_failed", (n_words < min_words) | (F.col("n_repeat_words") > n_words * F.lit(max_repeated))
    ).withColumn("kept", ~F.col("base_failed") & (F.col("lost_words") <= n_words * F.lit(max_lost)))


def document_quality(spark, base: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return clean_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words"
    )
