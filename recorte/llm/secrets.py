"""Find credentials in texts and tell live-looking ones from copied examples.

Candidates are found in one pass over the texts; only their spans and a hash of
their value go on. Over the whole corpus each value is then counted by distinct
repositories and owners. A value that many owners carry is an example out of
some manual; one that stays with few owners and looks random may still open a
door.
"""

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recorte.llm.work import written

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
PLACEHOLDER = re.compile(r"(?i)example|sample|placeholder|change.?me|your|dummy|test|x{4}|1234|abcd")

FOUND = "array<struct<kind:string,start:int,end:int,value:string,random:boolean>>"


def bits_per_character(value: str) -> float:
    n = len(value)
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values())


def looks_random(value: str) -> bool:
    """Many different characters in no pattern, and no word that marks a placeholder."""
    return bits_per_character(value) >= 3 and not PLACEHOLDER.search(value)


def _mixed(value: str) -> bool:
    return (any(c.isdigit() for c in value) and any(c.islower() for c in value)
            and any(c.isupper() for c in value) and bits_per_character(value) >= 3.5)


def candidates(text: str) -> list[tuple]:
    """(kind, start, end, hash of the value, looks random) of every candidate, in code points."""
    found = [("assign", m.start(), m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    taken = [(start, end) for _, start, end, _ in found]
    found += [("random", m.start(), m.end(), m[0]) for m in RANDOM.finditer(text)
              if _mixed(m[0]) and all(m.end() <= a or b <= m.start() for a, b in taken)]
    found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    return [(kind, start, end, hashlib.sha256(value.encode("utf-8", "surrogatepass")).hexdigest()[:32],
             looks_random(value)) for kind, start, end, value in found]


def listed_candidates(texts: pd.Series) -> pd.Series:
    fields = ("kind", "start", "end", "value", "random")
    return texts.map(lambda t: [dict(zip(fields, x)) for x in candidates(t)] if t else [])


def spans_text(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(docs: DataFrame, owner: Column, repository: Column, text: str = "text", common_owners: int = 3,
         common_repositories: int = 6) -> DataFrame:
    """Each row's columns but the text, as struct `record`, with its `spans`.

    A span has kind, start and end (code points, end exclusive), `live` and the
    `owners` and `repositories` that carry its value. `live` is false for values
    of `common_owners` or more owners, for those that fewer owners copied into
    `common_repositories` or more, and for placeholders. Spans of kind
    "random", tokens that no pattern but only their rarity betrays, are listed
    only if live. Null owners and repositories count as none. Null and empty texts have no spans;
    repeated rows get equal spans.
    """
    kept = [F.col(c) for c in docs.columns if c != text]
    found = written(docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("record"), owner.alias("owner"),
        repository.alias("repository"), F.pandas_udf(listed_candidates, FOUND)(F.col(text)).alias("found")), "secret-candidates")
    single = found.select("row", "owner", "repository", F.explode("found").alias("span"))
    spread = single.groupBy("span.value").agg(
        F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    live = F.col("span.random") & (F.col("owners") < common_owners) & (F.col("repositories") < common_repositories)
    judged = single.withColumn("value", F.col("span.value")).join(spread, "value").select(
        "row", F.struct("span.start", F.array_position(F.lit(list(KINDS)), F.col("span.kind")).alias("rank"),
                        "span.kind", "span.end", live.alias("live"), "owners", "repositories").alias("span"))
    listed = judged.filter("span.kind != 'random' OR span.live").groupBy("row").agg(
        F.sort_array(F.collect_list("span")).alias("spans"))
    none = F.array().cast(listed.schema["spans"].dataType)
    return found.join(listed, "row", "left").select("record", F.coalesce("spans", none).alias("spans"))
