"""Find benchmark passages in documents, with a few edits allowed.

The q-gram lemma: a passage of m characters that occurs with at most k edits
shares at least m + 1 - q(k + 1) of its q-grams with that place, on diagonals
that are at most k apart. Shared q-grams are therefore counted in overlapping
bands of diagonals; bands that reach the bound are verified by an alignment
within the band. Benchmark items are cut into closely overlapping pieces, so
that an excerpt is found wherever it starts in its item: every one of EXCERPT
words, and every one that is as long as a piece.

Benchmark texts are a query set: they are sent to the executors in blocks of
bounded size. One that needs several blocks is searched block by block, each in
a pass of its own over the documents, so that no process holds more than one.
"""

from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recorte.llm.work import written

Q = 8
PIECE = 64
#: Characters from the start of one piece to the next: at most half of them are missing from an
#: excerpt as long as a piece, which the allowed edits cover.
STEP = 8
#: So many words in a row make an excerpt, also if they are shorter than a piece.
EXCERPT = 13
#: Allowed edits for each character of a piece.
EDIT_RATE = 0.075
SPACE = 32
LEAKS = "array<struct<item_id:string,start:int,end:int,edits:int>>"


@lru_cache(1)
def _folded() -> np.ndarray:
    """For each code point below 65536 its lower case; a space for all but letters and digits."""
    def fold(c: str) -> int:
        low = c.lower()
        return ord(low) if c.isalnum() and len(low) == 1 else ord(c) if c.isalnum() else SPACE
    return np.array([fold(chr(i)) for i in range(65536)], np.uint32)


def folded(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits with single spaces between words; where each character stood."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    plain = np.where(codes < 65536, _folded()[codes & 0xFFFF], codes)
    keep = plain != SPACE
    keep[1:] |= keep[:-1]
    at = np.flatnonzero(keep)
    return plain[at], at


def gram_hashes(chars: np.ndarray) -> np.ndarray:
    """A hash for each Q consecutive characters (Q is a power of two)."""
    h, width, factor = chars.astype(np.uint64), 1, 0x9E3779B97F4A7C15
    while width < Q:
        if len(h) <= width:
            return h[:0]
        h = h[:-width] * np.uint64(factor) + h[width:]
        h ^= h >> np.uint64(29)
        width, factor = 2 * width, factor * factor % 2**64
    return h


def cuts(chars: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each piece of a folded item; items under 2 Q characters have none."""
    if len(chars) < 2 * Q:
        return []
    last = max(len(chars) - PIECE, 0)
    found = {(start, min(start + PIECE, len(chars))) for start in [*range(0, last, STEP), last]}
    gaps = np.concatenate([[-1], np.flatnonzero(chars == SPACE), [len(chars)]])
    gaps = gaps[np.append(np.diff(gaps) > 1, True)]
    starts, ends = gaps[:-EXCERPT] + 1, gaps[EXCERPT:]
    short = ends - starts < PIECE
    return sorted(found.union(zip(starts[short].tolist(), ends[short].tolist())))


class PassageIndex:
    """The q-grams of benchmark pieces, with the piece and offset of each."""

    def __init__(self, items: list[tuple[str, str]]):
        self.ids, self.pieces, self.owners = [i for i, _ in items], [], []
        for n, (_, text) in enumerate(items):
            chars = folded(text or "")[0]
            for start, end in cuts(chars):
                self.pieces.append(chars[start:end])
                self.owners.append(n)
        self.budgets = np.array([int(len(p) * EDIT_RATE) for p in self.pieces], np.int64)
        self.needed = np.array([len(p) + 1 - Q * (k + 1) for p, k in zip(self.pieces, self.budgets)], np.int64)
        hashes = [gram_hashes(p) for p in self.pieces]
        grams = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.piece = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]
        self.offset = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(h)) for h in hashes)])[order]
        self.bits = max(16, int(np.ceil(np.log2(len(grams) + 1))) + 4)
        # Short pieces need fewer shared q-grams; counted apart, they don't lower the bound for all others.
        usual = PIECE + 1 - Q * (int(PIECE * EDIT_RATE) + 1)
        self.known, self.least = np.zeros(1 << self.bits, np.uint8), {}
        for mark, group in ((1, self.needed >= usual), (2, self.needed < usual)):
            self.known[self._slots(self.grams[group[self.piece]])] |= mark
            self.least[mark] = int(self.needed[group].min(initial=usual))
        self.band = int(self.budgets.max()) + 1 if len(self.pieces) else 1

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - self.bits)

    def _dense(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of known q-grams with enough others near them to make up a piece."""
        marks = self.known[self._slots(hashes)]
        ends = np.minimum(np.arange(len(marks)) + PIECE + self.band, len(marks))
        dense = np.zeros(len(marks), bool)
        for mark, least in self.least.items():
            hit = marks & mark > 0
            total = np.concatenate([[0], np.cumsum(hit)])
            full = np.flatnonzero(total[ends] - total[:-1] >= least)
            if len(full):
                cover = np.zeros(len(hit) + 1, np.int64)
                np.add.at(cover, full, 1)
                np.add.at(cover, ends[full], -1)
                dense |= hit & (np.cumsum(cover[:-1]) > 0)
        return np.flatnonzero(dense)

    def search(self, text: str) -> list[tuple[str, int, int, int]]:
        """(item, start, end, edits) of every passage found, in code points of the text."""
        chars, at = folded(text)
        hashes = gram_hashes(chars)
        places = self._dense(hashes) if len(hashes) and len(self.pieces) else []
        if not len(places):
            return []
        first = np.searchsorted(self.grams, hashes[places], "left")
        count = np.searchsorted(self.grams, hashes[places], "right") - first
        hits = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        diagonal = np.repeat(places, count) - self.offset[hits] + PIECE
        band = diagonal // self.band
        span = len(chars) + 2 * PIECE
        keys, n = np.unique(np.concatenate([self.piece[hits] * span + band, self.piece[hits] * span + band + 1]),
                            return_counts=True)
        found: dict[int, list[tuple[int, int, int]]] = {}
        good = n >= self.needed[keys // span]
        for key in keys[good]:
            piece, low = int(key // span), (int(key % span) - 1) * self.band - PIECE
            match = aligned(self.pieces[piece], chars, low, 2 * self.band, int(self.budgets[piece]))
            if match:
                found.setdefault(self.owners[piece], []).append(match)
        return [(self.ids[item], int(at[a]), int(at[b - 1]) + 1, edits)
                for item, matches in sorted(found.items()) for a, b, edits in merged(matches)]


def merged(matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Overlapping or adjacent matches as one, with the most edits of any."""
    out: list[tuple[int, int, int]] = []
    for start, end, edits in sorted(matches):
        if out and start <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(end, out[-1][1]), max(edits, out[-1][2]))
        else:
            out.append((start, end, edits))
    return out


def aligned(piece: np.ndarray, chars: np.ndarray, low: int, width: int, budget: int) -> tuple[int, int, int] | None:
    """Where `piece` fits into `chars` with the fewest edits, if `budget` suffices: start, end, edits.

    Only places that start on diagonals low to low + width are tried, and the
    alignment may drift by the budget to either side.
    """
    m, lanes = len(piece), width + 2 * budget + 1
    base = low - budget
    padded = np.full(m + lanes + 1, 0xFFFFFFFF, np.uint32)
    a, b = max(base, 0), min(base + m + lanes, len(chars))
    if a < b:
        padded[a - base:b - base] = chars[a:b]
    places = np.lib.stride_tricks.sliding_window_view(padded, m)[budget:budget + width + 1]
    exact = np.flatnonzero((places == piece).all(axis=1))
    if len(exact):
        begin = base + budget + int(exact[0])
        return begin, begin + m, 0
    steps = np.arange(lanes)
    cost = np.where((steps >= budget) & (steps <= budget + width), 0, budget + 1)
    start = steps.copy()
    for i in range(m):
        # A lane is a diagonal: staying on it reads a character of each, the next lane drops one
        # of the piece, the one before inserts one of the text.
        same = cost + (padded[i:i + lanes] != piece[i])
        drop = np.append(cost[1:] + 1, budget + 1)
        best, from_ = np.minimum(same, drop), np.where(same <= drop, start, np.append(start[1:], 0))
        lead = best - steps
        low_so_far = np.minimum.accumulate(lead)
        source = np.maximum.accumulate(np.where(lead == low_so_far, steps, 0))
        cost, start = low_so_far + steps, from_[source]
    lane = int(np.argmin(cost))
    if cost[lane] > budget:
        return None
    begin, end = max(base + int(start[lane]), 0), min(base + m + lane, len(chars))
    return (begin, end, int(cost[lane])) if begin < end else None


def passage_finder(spark, items: list[tuple[str, str]]):
    """A column function that lists the passages of these items in a text, and the broadcast index it reads."""
    index = spark.sparkContext.broadcast(PassageIndex(items))

    @F.pandas_udf(LEAKS)
    def find(texts: pd.Series) -> pd.Series:
        fields = ("item_id", "start", "end", "edits")
        return texts.map(lambda t: [dict(zip(fields, x)) for x in index.value.search(t)] if t else [])

    return find, index


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", block_chars: int = 1_000_000) -> DataFrame:
    """Each row as struct `record` with its `leaks`: item_id (as text), start, end and edits.

    Case, punctuation and spacing don't count. Items under 16 letters and
    digits, null texts and null items have no passages; an empty benchmark finds
    nothing. Repeated items are each reported, repeated documents get equal
    leaks.

    A benchmark of up to `block_chars` characters is searched when the result is
    read. A larger one is searched at once, in blocks of about that size: the
    leaks of a block are written, by digest of the text, before the next is built.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("item")).filter("item IS NOT NULL")
    total = items.agg(F.coalesce(F.sum(F.length("item")), F.lit(0))).first()[0]
    record = F.struct(*[F.col(c) for c in docs.columns]).alias("record")
    if total <= block_chars:
        find, _ = passage_finder(docs.sparkSession, [tuple(r) for r in items.collect()])
        return docs.select(record, find(F.col(text)).alias("leaks"))
    block = F.pmod(F.xxhash64("id", "item"), F.lit(-(-int(total) // block_chars)))
    digest = F.sha2(F.col(text).cast("binary"), 256).alias("digest")
    parts: list[DataFrame] = []
    for (number,) in sorted(items.select(block).distinct().collect()):
        find, index = passage_finder(docs.sparkSession, [tuple(r) for r in items.filter(block == number).collect()])
        some = F.filter(F.array(find(F.col(text))), lambda leaks: F.size(leaks) > 0)
        found = docs.select(digest, F.lit(number).alias("block"), F.explode_outer(some).alias("leaks"))
        parts.append(written(found.filter("leaks IS NOT NULL"), "benchmark-block"))
        index.destroy()
    of_blocks = F.array_sort(F.collect_set(F.struct("block", "leaks")))
    leaks = reduce(DataFrame.union, parts).groupBy("digest").agg(F.flatten(of_blocks["leaks"]).alias("leaks"))
    return docs.select(record, digest).join(leaks, "digest", "left").select(
        "record", F.coalesce("leaks", F.array().cast(LEAKS)).alias("leaks"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, **search) -> DataFrame:
    """The documents in which no benchmark passage was found."""
    return with_leaks(docs, benchmark, **search).filter(F.size("leaks") == 0).select("record.*")
