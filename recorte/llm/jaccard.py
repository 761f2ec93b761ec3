"""Exact near-duplicate classes by the Jaccard similarity of word shingles.

Texts with equal shingle sets form a class at once. Between classes, a
token-group matrix rules out nearly all comparisons: it holds, for every group
of similar texts, the union of the group's tokens (shingles). A text can only
be similar to a member of another group if enough of its tokens lie in that
group's union, so only groups that reach this bound are opened.

1. Each class is a group of its own. The matrix, restricted to the smallest
   tokens of each class, tells how many of them other classes hold. Texts that
   merely share a passage fall out here.
2. Classes left are gathered into groups of verified similar texts: those that
   agree on a min-hash are compared with the most central of them, not with each other.
3. The matrix of these groups' whole unions shows which groups overlap enough
   with others. A member of such a group asks the larger ones for its tokens,
   the least common first, as long as those from there on can make a link; it
   is compared with the members that hold one of them equally early.

No pair above the threshold is lost: steps 1 and 3 drop only what the bounds
exclude, and pairs inside a group of step 2 are connected already.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recorte.llm.components import components
from recorte.llm.shingles import mixed, shingles
from recorte.llm.work import written

#: Similarity in hundredths from which two texts link.
PERCENT = 75
#: Tokens in one cell of the matrix, on average; bounds the memory of a task.
CELL_TOKENS = 2_000_000
#: Texts that are summed up before their tokens are dealt out.
BATCH_ROWS = 2000
#: Bits of the sieve that spares texts a shuffle: 8 MB, however many texts there are.
SIEVE_BITS = 1 << 26
MIN_HASHES = 6
SEEDS = mixed(np.arange(1, MIN_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def needed(n):
    """Tokens that a set of n shares at least with any set it links with."""
    return -(-PERCENT * n // 100)


def extra(n):
    """How many shared tokens beyond the first the prefix of a set of n has to show."""
    return n // 10


def prefix_length(n: int) -> int:
    """Of two linked sets, the smallest tokens of each, so many, have extra(n) + 1 in common."""
    return n - needed(n) + 1 + extra(n)


def largest_partner(shared: Column, n: Column) -> Column:
    """The size up to which a set may link with one of n tokens if they share so many."""
    return F.floor(shared * (100 + PERCENT) / PERCENT) - n


def size_band(n: Column) -> Column:
    """Sets of one band differ in size by about a twentieth at most."""
    return F.floor(F.log(n.cast("double")) * 20).cast("int")


def set_class(tokens: np.ndarray) -> int:
    """A hash of the whole set that is 0 for the empty set only."""
    return int(np.bitwise_xor.reduce(mixed(tokens + np.uint64(len(tokens)))).view(np.int64)) or 1 if len(tokens) else 0


def set_summary(texts: pd.Series) -> pd.DataFrame:
    """Per text: number of tokens and class."""
    return pd.DataFrame([(len(s), set_class(s)) for s in map(shingles, texts)], columns=["n", "class"], dtype="int64")


def set_tokens(texts: pd.Series) -> pd.DataFrame:
    """Per text: all tokens and its min-hashes."""
    sets = [shingles(t) for t in texts]
    return pd.DataFrame({
        "tokens": [s.view(np.int64) for s in sets],
        "hashes": [np.array([mixed(s * seed).min() for seed in SEEDS] if len(s) else [], np.uint64).view(np.int64) for s in sets],
    })


def _distinct_pairs(tokens: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs sorted by token without repeats, and how many owners each pair's token has."""
    order = np.lexsort((owners, tokens))
    tokens, owners = tokens[order], owners[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])
    tokens, owners = tokens[new], owners[new]
    starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(tokens)))
    return tokens, owners, np.repeat(sizes, sizes)


def class_prefixes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and owners for texts: the smallest tokens of each, owned by its class."""
    owners, prefixes = [], []
    for text in batch.column("text"):
        tokens = shingles(text.as_py())
        prefixes.append(tokens[:prefix_length(len(tokens))].copy())
        owners.append(set_class(tokens))
    return np.concatenate(prefixes), np.repeat(np.array(owners, np.int64), [len(p) for p in prefixes])


def group_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and owners for rows that list them."""
    lists = batch.column("tokens")
    return (lists.flatten().to_numpy().view(np.uint64),
            np.repeat(batch.column("owner").to_numpy(), np.diff(lists.offsets.to_numpy())))


def overlaps(rows: DataFrame, tokens_of: Callable, total_tokens: int) -> DataFrame:
    """For each `owner`, how many tokens of its union (those of all its rows) other owners hold too.

    `tokens_of` gives the tokens and their owners for a batch of rows. The
    matrix is dealt out by token into cells of bounded size. Batches are summed
    up first: a token that several owners in one share is counted on the spot
    and sent on once, however common it is.
    """
    cells = 1 << max(4, int(np.ceil(np.log2(max(total_tokens, 1) / CELL_TOKENS))))
    schema = pa.schema([("cell", pa.int32()), *((c, pa.binary()) for c in ("keys", "owners", "done", "counts"))])

    def deal(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                tokens, owners, held_by = _distinct_pairs(*tokens_of(batch.slice(start, BATCH_ROWS)))
                if not len(tokens):
                    continue
                shared = held_by > 1
                done, counts = np.unique(owners[shared], return_counts=True)
                kept = ~shared | np.concatenate([[True], tokens[1:] != tokens[:-1]])
                tokens, owners = tokens[kept], np.where(shared, 0, owners)[kept]
                cell = (tokens & np.uint64(cells - 1)).astype(np.uint16 if cells <= 1 << 16 else np.int64)
                order = np.argsort(cell, kind="stable")
                keys, owners = (tokens >> np.uint64(24)).astype(np.uint32)[order], owners[order]
                bounds = np.searchsorted(cell[order], np.arange(cells + 1))
                used = np.flatnonzero(np.diff(bounds))
                parts = np.array_split(np.arange(len(done)), len(used))
                yield pa.RecordBatch.from_pydict({
                    "cell": pa.array(used, pa.int32()),
                    "keys": [keys[bounds[c]:bounds[c + 1]].tobytes() for c in used],
                    "owners": [owners[bounds[c]:bounds[c + 1]].tobytes() for c in used],
                    "done": [done[p].tobytes() for p in parts],
                    "counts": [counts[p].tobytes() for p in parts],
                }, schema=schema)

    def count(table: pa.Table) -> pa.Table:
        def joined(column: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)

        keys, owners, held_by = _distinct_pairs(joined("keys", np.uint32), joined("owners", np.int64))
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        shared = (held_by > 1) | np.repeat(np.logical_or.reduceat(owners == 0, starts), sizes)
        found, counts = np.unique(owners[shared & (owners != 0)], return_counts=True)
        return pa.table({"owner": np.concatenate([found, joined("done", np.int64)]),
                         "shared": np.concatenate([counts, joined("counts", np.int64)])})

    dealt = rows.mapInArrow(deal, "cell int, keys binary, owners binary, done binary, counts binary")
    return dealt.groupBy("cell").applyInArrow(count, "owner long, shared long").groupBy("owner").agg(
        F.sum("shared").alias("shared"))


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of the pairs (a, b) of classes, those whose token sets are similar enough."""
    one = sets.select(F.col("class").alias("a"), F.col("tokens").alias("x"))
    other = sets.select(F.col("class").alias("b"), F.col("tokens").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(one, "a").join(other, "b").filter(
        100 * both >= PERCENT * (F.size("x") + F.size("y") - both)).select("a", "b")


def sieved(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """`rows` without most of those whose `key` is not in `wanted`; none that is gets lost."""
    place = F.pmod(F.col(key), F.lit(SIEVE_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = wanted.groupBy(bucket.alias("sieve_bucket")).agg(F.bitmap_construct_agg(bit).alias("sieve_bits"))
    byte = F.conv(F.hex(F.substring("sieve_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bits), bucket == F.col("sieve_bucket")).filter(
        F.getbit(byte, (bit % 8).cast("int")) == 1).select(rows.columns)


def class_links(docs: DataFrame, summary: DataFrame) -> DataFrame:
    """Links (a, b) that connect all classes with similar token sets."""
    total = summary.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shared = overlaps(docs.select("text"), class_prefixes, int(total) // 3)
    # A partner may be smaller by the threshold, and its prefix shows fewer common tokens then.
    classes = summary.filter("n > 0").groupBy("class").agg(F.min("row").alias("row"), F.first("n").alias("n"))
    least = F.floor(F.ceil(F.col("n") * PERCENT / 100) / 10) + 1
    open_classes = written(classes.join(shared, classes["class"] == shared["owner"]).filter(
        F.col("shared") >= least).select("class", "row", (F.col("shared") / F.col("n")).alias("central")), "open-classes")
    tokens = F.pandas_udf(set_tokens, "tokens array<long>, hashes array<long>")("text")
    sets = written(sieved(docs, open_classes, "row").join(open_classes, "row").select("class", "central", tokens.alias("t")).select("class", "central", "t.*"), "token-sets")

    # The original of a family of edited copies shares the most with others, and links with the most.
    keyed = sets.select("class", "central", F.posexplode("hashes").alias("i", "hash"))
    hubs = keyed.groupBy("i", "hash").agg(F.max(F.struct("central", "class")).alias("hub"), F.count("*").alias("k")).filter("k > 1")
    near = keyed.join(hubs.select("i", "hash", F.col("hub.class").alias("b")), ["i", "hash"]).filter("class != b").select(F.col("class").alias("a"), "b").distinct()
    links = written(linked(near, sets), "similar-classes")

    groups = components(links)
    grouped = written(sets.join(groups, sets["class"] == groups["node"], "left").select(
        "class", "tokens", F.coalesce("component", "class").alias("owner")), "grouped-sets")
    return links.union(links_between_groups(grouped))


def links_between_groups(sets: DataFrame) -> DataFrame:
    """Links between members of different groups (`owner`), found through the groups' token unions."""
    needs = sets.groupBy("owner").agg(F.min(F.ceil(F.size("tokens") * PERCENT / 100)).alias("least"),
                                      F.sum(F.size("tokens")).alias("n"), F.count("*").alias("members"))
    total = needs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    busy = written(overlaps(sets.select("owner", "tokens"), group_tokens, int(total)).join(needs, "owner").filter(
        "shared >= least").select("owner", "members"), "busy-groups")
    left = written(sieved(sets, busy, "owner").join(busy, "owner"), "overlapping-groups")

    # Tokens of one group only come first, then rare ones. If a token is the first that two sets
    # share, they share no more than `rest`, the tokens from there on: late tokens open nothing.
    tokens = left.select("class", F.struct("members", "owner").alias("group"), F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    unions = tokens.groupBy("token").agg(F.count("*").alias("held_by"), F.min("group").alias("low"), F.max("group").alias("top")).filter("low != top")
    common_last = Window.partitionBy("class").orderBy(F.desc("held_by"), F.desc("token"))
    shared = tokens.join(unions, "token").select("class", "group", "n", "token", "held_by", (F.col("group") != F.col("top")).alias("asks"))
    early = written(shared.withColumn("rest", F.row_number().over(common_last)).filter(
        100 * F.col("rest") >= PERCENT * F.col("n")).withColumn("band", size_band(F.col("n"))), "early-tokens")

    # Members of the smaller group ask those of the larger one, which has fewer unusual tokens.
    most = F.least(largest_partner(F.col("rest"), F.col("n")), F.floor(F.col("n") * 100 / PERCENT))
    asking = early.filter("asks").select(
        "class", "group", "n", "token", "rest",
        F.explode(F.sequence(size_band(F.ceil(F.col("n") * PERCENT / 100)), size_band(most))).alias("band"))
    opened = early.select("token", "band", *[F.col(c).alias(f"b_{c}") for c in ("class", "group", "n", "rest")])
    pairs = asking.join(opened, ["token", "band"]).filter(F.col("group") < F.col("b_group")).filter(
        (100 + PERCENT) * F.least("rest", "b_rest") >= PERCENT * (F.col("n") + F.col("b_n")))
    return linked(pairs.select(F.col("class").alias("a"), F.col("b_class").alias("b")).distinct(), left)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's columns but the text, as struct `record`, with `n_shingles` and `component_id`.

    `component_id` is the smallest id that links lead to, the row's own
    included. Texts without words, null or not, link with nothing. Rows with a
    null id take part and get their component's id, or null if it has none.
    Repeated rows have equal texts and so one component. The input is read
    several times and must not change meanwhile.
    """
    kept = F.struct(*[F.col(c) for c in docs.columns if c != text])
    row = F.xxhash64(F.col(doc_id), F.col(text))
    packed = docs.select(kept.alias("record"), row.alias("row"), F.col(text).alias("text"))
    found: Column = F.pandas_udf(set_summary, "n long, class long")(F.col("text"))
    summary = written(packed.select("record", "row", found.alias("s")).select("record", "row", "s.n", "s.class"), "shingle-sets")
    one_each = packed.select("row", "text")
    groups = written(components(class_links(one_each, summary)), "components")
    labelled = summary.join(groups, summary["class"] == groups["node"], "left").select(
        "record", "n", F.coalesce("component", "class").alias("component"))
    smallest = labelled.filter("n > 0").groupBy("component").agg(F.min(F.col("record")[doc_id]).alias("component_id"))
    with_words = labelled.filter("n > 0").join(smallest, "component").select("record", "n", "component_id")
    without = labelled.filter("n = 0").select("record", "n", F.col("record")[doc_id].alias("component_id"))
    return with_words.union(without).withColumnRenamed("n", "n_shingles")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates of one with a smaller id.

    Rows with different texts that share an id stay or go together; rows with a
    null id stay. Of rows that agree in both id and text one is left, whatever
    their other columns hold.
    """
    def row_hash(rows: DataFrame) -> Column:
        return F.xxhash64(rows[doc_id], rows[text])

    found = near_duplicates(docs.select(doc_id, text, row_hash(docs).alias("row_hash")), doc_id, text)
    judged = written(found.select(F.col("record")[doc_id].alias(doc_id), F.col("record.row_hash").alias("row_hash"), "component_id"), "judged-rows")
    later = written(judged.filter(F.col(doc_id) != F.col("component_id")).select(doc_id).distinct(), "later-copies")
    again = written(judged.groupBy("row_hash").count().filter("count > 1").select(F.col("row_hash").alias("again")), "repeated-rows")
    kept = docs.join(later, doc_id, "left_anti").select(docs.columns)
    # The hash only says which rows to compare; the others need no shuffle.
    single = kept.join(again, row_hash(kept) == again["again"], "left_anti")
    repeated = kept.join(again, row_hash(kept) == again["again"], "left_semi")
    return single.union(repeated.dropDuplicates([doc_id, text]))
