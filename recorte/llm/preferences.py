"""Format preference pairs: one prompt, two completions, and what to train on.

A chosen and a rejected conversation usually begin alike. The longest run of
equal first turns is rendered once as the prompt; what follows is rendered as a
completion for each side, with the character spans of the assistant's words.
Everything outside these spans is masked: no loss is taken on user turns, role
headers or the prompt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def header(role: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit("\n"))


def plain(text: Column) -> Column:
    """Text in which turn marks are broken up, so that no content can end or open a turn."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def rendered(turn: Column) -> Column:
    return F.concat(header(turn["role"]), plain(turn["text"]), F.lit(CLOSE + "\n"))


def shared_turns(one: Column, other: Column) -> Column:
    """Length of the longest common prefix of two arrays of turns."""
    same = F.zip_with(one, other, lambda a, b: a.eqNullSafe(b))
    first_difference = F.array_position(same, F.lit(False))
    return F.when(first_difference == 0, F.size(one)).otherwise(first_difference - 1).cast("int")


def trained_spans(turns: Column) -> Column:
    """Spans (start, end) of the assistant's contents and closing marks in the rendered turns."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(header(turn["role"]))
        end = start + F.length(plain(turn["text"])) + len(CLOSE)
        span = F.array(F.struct(start.cast("int").alias("start"), end.cast("int").alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((end + 1).cast("int").alias("at"), spans.alias("spans"))

    return F.aggregate(turns, begin, step, lambda done: done["spans"])


def conversations_of(turns: DataFrame, keys: list[str]) -> DataFrame:
    """One row per conversation: the keys and its turns in order, repeated rows once.

    A conversation is one training example, so it has to fit into a row. Rows
    with a null key belong to none and are left out. Null roles become "user".
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), "text")
    ordered = F.array_sort(F.collect_set(turn))
    return turns.dropna(subset=keys).groupBy(*keys).agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def preference_examples(chosen: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """Training examples from the turns (key, turn, role, text) of both sides.

    Returns the key, `prompt_turns`, `prompt`, and for each side the completion
    and the spans to train on. Sides that don't differ give two empty
    completions; when one side is the other's beginning, it has an empty one.
    Keys that only one side has are left out, as they state no preference. Null
    texts count as empty ones when rendered.
    """
    pairs = conversations_of(chosen, [key]).withColumnRenamed("turns", "good").join(
        conversations_of(rejected, [key]).withColumnRenamed("turns", "bad"), key)
    pairs = pairs.withColumn("prompt_turns", shared_turns(F.col("good"), F.col("bad")))

    def rest(turns: str) -> Column:
        return F.slice(turns, F.col("prompt_turns") + 1, F.size(turns))

    def text(turns: Column) -> Column:
        return F.array_join(F.transform(turns, rendered), "")

    return pairs.select(
        key, "prompt_turns", text(F.slice("good", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        text(rest("good")).alias("chosen"), trained_spans(rest("good")).alias("chosen_spans"),
        text(rest("bad")).alias("rejected"), trained_spans(rest("bad")).alias("rejected_spans"))
