"""Line-first cleaning of documents.

Every line is judged on its own: it must end like a sentence, must not be
mostly punctuation, must not be a navigation bar and must not be a boilerplate
notice. Failing lines are removed, and a document that loses too much of its
text in this way, or breaks a rule on the whole text, is rejected. All of it
is one projection of built-in functions: no shuffle, no second reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recorte.llm.work import WORD, let, words_of

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"

#: A sentence's last mark, with closing quotes or brackets after it.
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*\s*$"""
#: Phrases of notices that sites repeat on every page.
BOILERPLATE = (
    r"(?i)all rights reserved|licensed under|released under the|privacy policy|terms of (?:use|service)|"
    r"cookie(?:s| policy)|enable javascript|subscribe to our|powered by|lorem ipsum|skip to (?:main )?content"
)
#: Marks that separate the entries of a menu or a breadcrumb trail.
MENU_MARK = r"[|•·»›→]|\s>\s"


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def line_passes(line: Column, max_marks: float = 0.15, min_entry_words: float = 4) -> Column:
    """Whether a line is text: ended as a sentence, few marks, no menu, no notice.

    A menu has at least two separators and fewer than `min_entry_words` words an entry.
    """
    marks = F.regexp_count(line, F.lit(r"[\p{P}\p{S}]"))
    entries = F.regexp_count(line, F.lit(MENU_MARK)) + 1
    return (
        line.rlike(SENTENCE_END)
        & (marks <= F.greatest(F.lit(3.0), max_marks * _length_without(line, BLANKS)))
        & ~((entries >= 3) & (F.regexp_count(line, F.lit(WORD)) < min_entry_words * entries))
        & ~line.rlike(BOILERPLATE)
    )


def repeated_words(words: Column, width: int = 3) -> Column:
    """Words inside windows of `width` words that the text has twice or more, first ones included.

    Windows are sorted by a 64-bit fingerprint, which brings equal ones together.
    """
    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= width, F.sequence(F.lit(0), F.size(w) - width)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(
            F.xxhash64(*[F.get(w, i + k) for k in range(width)]).alias("h"), i.alias("at")))

    def repeated(s: Column) -> Column:
        return F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]))

    starts = F.sort_array(F.transform(let(F.sort_array(let(words, windows)), repeated), lambda x: x["at"]))
    begin = F.struct(F.lit(-width).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        starts, begin,
        lambda a, at: F.struct(at.alias("last"), (a["n"] + F.least(F.lit(width), at - a["last"])).alias("n")),
        lambda a: a["n"])


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.5, min_words: int = 50,
                max_repeated: float = 0.5) -> DataFrame:
    """Each row as struct `record` with its statistics, `cleaned` text and verdict `kept`.

    A document fails its base check with fewer than `min_words` words or more
    than `max_repeated` of them in repeated three-word windows; it is also
    rejected when removed lines hold more than `max_lost` of its characters in
    words. Lines without words are neither judged nor counted and stay. Null
    and empty texts have no words, so they fail; their `cleaned` text is null
    or empty. Rows don't affect each other, so repeated rows get equal verdicts.
    """
    packed = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("record"))
    whole = F.coalesce(F.col("record")[text], F.lit(""))
    lines = F.split(whole, "\n")
    has_word = F.filter(lines, lambda x: x.rlike(WORD))
    stats = packed.select(
        "record",
        let(words_of(whole), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                repeated_words(w).alias("n_repeat_words"))).alias("counts"),
        _length_without(whole, BLANKS).cast("long").alias("word_chars"),
        (F.length(whole) - _length_without(whole, SYMBOLS)).cast("long").alias("n_symbols"),
        let(has_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.filter(lines, lambda x: ~x.rlike(WORD) | line_passes(x)).alias("good"),
    )
    n_words, n_repeat = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    cleaned = F.array_join("good", "\n")
    left = _length_without(cleaned, BLANKS).cast("long")
    judged = stats.select(
        "record", n_words.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        n_repeat.alias("n_repeat_words"),
        ((n_words < min_words) | (n_repeat > max_repeated * n_words)).alias("base_failed"),
        left.alias("clean_chars"),
        F.when(F.col("record")[text].isNotNull(), cleaned).alias("cleaned"),
    )
    lost = F.col("word_chars") - F.col("clean_chars")
    return judged.withColumn("kept", ~F.col("base_failed") & (lost <= max_lost * F.col("word_chars")))
