"""A quality classifier made of readable rules.

Shallow trees are grown on text statistics of labelled documents. Every path in
them is a conjunction of comparisons, such as "few distinct words and many
symbols". A lasso-penalised logistic regression gives most of these rules the
weight zero; those left are compiled into one Spark column expression, so that
scoring needs no model object and no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recorte.llm.line_rules import BLANKS, SENTENCE_END, SYMBOLS
from recorte.llm.work import let, uniform, words_of, written

STATISTICS = ("words", "word_length", "symbols", "marks", "capitals", "digits", "distinct", "stutter", "ended_lines")

#: Tasks that fit a model; its examples are few, see `learn`.
FIT_PARTITIONS = 16

#: A comparison: statistic, "<=" or ">", threshold.
Condition = tuple[str, str, float]


def statistics(text: Column) -> Column:
    """Struct of the text's statistics; null and empty texts have zeros throughout.

    Shares are of the characters in words (symbols, marks, capitals, digits),
    of the words (distinct; stutter: equal to the word before) or of the lines.
    """
    whole = F.coalesce(text, F.lit(""))
    bare = F.translate(whole, BLANKS, "")

    def share(part: Column, of: Column) -> Column:
        return F.coalesce(part / F.nullif(of, F.lit(0)), F.lit(0.0))

    def of_words(w: Column) -> Column:
        following = F.slice(w, F.lit(2), F.size(w))
        stutter = F.size(F.filter(F.zip_with(w, following, lambda a, b: a == b), lambda same: same))
        return F.struct(F.size(w).cast("double").alias("n"), share(F.size(F.array_distinct(w)), F.size(w)).alias("distinct"),
                        share(stutter, F.size(w)).alias("stutter"))

    def of_characters(b: Column) -> Column:
        def without(characters: str) -> Column:
            return share(F.length(b) - F.length(F.translate(b, characters, "")), F.length(b))
        return F.struct(F.length(b).alias("n"), without(SYMBOLS).alias("symbols"), without(".,;:!?").alias("marks"),
                        share(F.regexp_count(b, F.lit(r"\p{Lu}")), F.length(b)).alias("capitals"),
                        without("0123456789").alias("digits"))

    def of_lines(x: Column) -> Column:
        return share(F.size(F.filter(x, lambda line: line.rlike(SENTENCE_END))), F.size(x))

    lines = F.filter(F.split(whole, "\n"), lambda line: F.trim(line) != "")
    words, characters = let(words_of(whole), of_words), let(bare, of_characters)
    return let(F.struct(words.alias("w"), characters.alias("c"), let(lines, of_lines).alias("ended")), lambda s: F.struct(
        s["w"]["n"].alias("words"), share(s["c"]["n"], s["w"]["n"]).alias("word_length"),
        *[s["c"][k].alias(k) for k in ("symbols", "marks", "capitals", "digits")],
        s["w"]["distinct"].alias("distinct"), s["w"]["stutter"].alias("stutter"), s["ended"].alias("ended_lines")))


def paths(tree: str, names: tuple[str, ...]) -> list[tuple[Condition, ...]]:
    """Every path from the root of a tree, as Spark prints it, to any node below."""
    found, path = [], []
    for line in tree.splitlines():
        split = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if split:
            depth = len(split[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(split[2])], split[3], float(split[4])))]
            found.append(tuple(c for _, c in path))
    return found


def holds(rule: tuple[Condition, ...], stats: Column) -> Column:
    tests = [stats[name] <= limit if sign == "<=" else stats[name] > limit for name, sign, limit in rule]
    return reduce(lambda a, b: a & b, tests)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the sum of those that hold, plus the intercept, is the log-odds of good quality."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, stats: Column) -> Column:
        terms = [F.when(holds(rule, stats), F.lit(weight)).otherwise(0.0) for rule, weight in self.rules]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.intercept))))


def fit_rules(examples: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 5) -> RuleModel:
    """Learn from rows with `stats` and `label` (0 or 1); rows with another label are left out.

    Rows are dealt and sorted by a hash, so that the model doesn't depend on how
    the examples were stored. Without rows of both labels there is nothing to tell apart: the model then
    has no rules, and gives everything the share of label 1 (one half without
    any rows).
    """
    usable = examples.filter(F.col("label").isin(0, 1)).select("stats", F.col("label").cast("double").alias("label"))
    dealt = usable.repartition(FIT_PARTITIONS, F.xxhash64("stats")).sortWithinPartitions(F.xxhash64("stats"), "label")
    chosen = written(dealt, "labelled-statistics")
    n, positive = chosen.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if positive in (0, n):
        return RuleModel(0.0 if not n else 10.0 if positive else -10.0, ())
    vectors = chosen.select("stats", "label", array_to_vector(F.array(*[F.col("stats")[s] for s in STATISTICS])).alias("x"))
    forest = RandomForestClassifier(featuresCol="x", numTrees=trees, maxDepth=depth, seed=seed).fit(vectors)
    rules = sorted({p for tree in forest.trees for p in paths(tree.toDebugString, STATISTICS)})
    if not rules:
        return RuleModel(0.0, ())
    marks = F.array(*[holds(r, F.col("stats")).cast("double") for r in rules])
    fitted = LogisticRegression(featuresCol="x", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        chosen.select("label", array_to_vector(marks).alias("x")))
    weights = fitted.coefficients.toArray()
    return RuleModel(float(fitted.intercept), tuple((r, float(w)) for r, w in zip(rules, weights) if w))


def training_fold(doc_id: Column) -> Column:
    """True for the documents that may be learnt from, two in three; the others are held out."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) != 1


def learn(docs: DataFrame, stats: Column, labels: DataFrame, doc_id: str = "doc_id", label: str = "quality",
          max_examples: int = 200_000, seed: int = 5, **fitting) -> RuleModel:
    """Fit on the rows of `docs` whose `id` has a label and is not held out; `stats` are computed for these alone.

    About `max_examples` labels are used, chosen by a hash of their ids, so they
    can be sent to every task. A label that is listed twice counts once.
    """
    marked = labels.select(F.col(doc_id).alias("labelled"), F.col(label).alias("label"))
    usable = marked.filter(F.col("label").isin(0, 1) & training_fold(F.col("labelled"))).distinct()
    chosen = usable.filter(uniform(seed, F.col("labelled")) < max_examples / max(1, usable.count()))
    examples = docs.join(F.broadcast(chosen), F.col("id") == F.col("labelled"))
    return fit_rules(examples.select(stats.alias("stats"), "label"), seed=seed, **fitting)


def score_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", **learning) -> DataFrame:
    """Each row's columns but the text, as struct `record`, with `held_out` and `score`.

    The model is fitted on labelled documents outside the held-out fold. Null
    ids are in no fold to learn from and count as held out. Null and empty texts
    are scored like others, by statistics of zero.
    """
    kept = [F.col(c) for c in docs.columns if c != text]
    measured = written(docs.select(F.struct(*kept).alias("record"), F.col(doc_id).alias("id"),
                                   statistics(F.col(text)).alias("stats")), "statistics")
    model = learn(measured, F.col("stats"), labels, doc_id, **learning)
    may_learn = F.coalesce(training_fold(F.col("id")), F.lit(False))
    return measured.select("record", (~may_learn).alias("held_out"), model.score(F.col("stats")).alias("score"))


def good_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   least: float = 0.5, **learning) -> DataFrame:
    """The documents that score `least` or more, with all their columns.

    Texts stay where they are: what is learnt from the statistics comes back as
    a filter on the input. Null and empty texts are scored by statistics of zero;
    repeated rows stay or go together.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    model = learn(texts, statistics(F.col("text")), labels, doc_id, **learning)
    return docs.filter(model.score(statistics(F.col(text))) >= least)
