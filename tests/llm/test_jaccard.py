import random
import re

import numpy as np
import pytest

from recorte.llm.components import components
from recorte.llm.jaccard import links_between_groups, near_duplicates, prefix_length, sieved
from recorte.llm.shingles import shingles
from tests.llm.builders import documents

RNG = random.Random(8)


def words(n):
    return ["".join(RNG.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


def varied(base, changes):
    out = list(base)
    for _ in range(changes):
        out[RNG.randrange(len(out))] = RNG.choice(words(1))
    return out


def plain_set(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def plain_components(texts):
    sets, parent = [plain_set(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return [(len(s), root(i)) for i, s in enumerate(sets)]


def corpus():
    """Families of near copies, chains of them, texts that share a passage, and odd texts."""
    texts, passage = [], words(40)
    for _ in range(12):
        base = words(RNG.choice([6, 12, 60, 200]))
        texts += [" ".join(varied(base, RNG.choice([0, 1, 2, 4, 8]))) for _ in range(8)]
        texts += [" ".join(passage + words(RNG.choice([3, 10, 15, 80])))]
    chain = words(120)
    for _ in range(12):
        chain = varied(chain, 3)
        texts.append(" ".join(chain).upper() + "\n")
    texts += [None, "", " \t", "one", "ONE ", "one two three four", "é\x1fü a b c d", "é\x1fü a b c d", "x " * 20_000]
    RNG.shuffle(texts)
    return texts


def test_components_equal_a_comparison_of_all_pairs(spark):
    texts = corpus()
    docs = documents(spark, texts).withColumnRenamed("lang", "component_id").repartition(5)
    got = {r.record.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain_components(texts)


def test_groups_are_opened_when_nothing_was_linked_before(spark):
    texts = [t for t in dict.fromkeys(corpus()) if plain_set(t)]
    sets = [shingles(t).view(np.int64).tolist() for t in texts]
    rows = spark.createDataFrame([(i, s, i) for i, s in enumerate(sets)], "class long, tokens array<long>, owner long")
    got = {(r.a, r.b) for r in links_between_groups(rows).collect()}
    plain = [plain_set(t) for t in texts]
    assert got == {(i, j) for j, b in enumerate(plain) for i, a in enumerate(plain[:j]) if 100 * len(a & b) >= 75 * len(a | b)}


@pytest.mark.parametrize("n", [1, 2, 4, 7, 40, 333])
def test_prefixes_of_similar_sets_meet(n):
    for _ in range(50):
        both = {RNG.random() for _ in range(-(-3 * n // 4))}
        a = sorted(both | {RNG.random() for _ in range(n - len(both))})
        b = sorted(both)
        least = -(-75 * n // 100) // 10 + 1
        assert len(set(a[:prefix_length(len(a))]) & set(b[:prefix_length(len(b))])) >= min(least, 1 + len(b) // 10)


def test_components_of_paths_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200), (200, 201)]
    got = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


def test_null_ids_repeated_rows_and_empty_table(spark):
    text = " ".join(words(30))
    docs = documents(spark, [text, text, text, None, "solo text"], ids=[None, 5, 5, None, None])
    got = sorted((str(r.record.doc_id), r.n_shingles, r.component_id) for r in near_duplicates(docs).collect())
    assert got == sorted([("None", 26, 5), ("5", 26, 5), ("5", 26, 5), ("None", 0, None), ("None", 1, None)])
    assert near_duplicates(docs.limit(0)).count() == 0


def test_sieve_keeps_every_wanted_row_and_few_others(spark):
    rows = spark.range(-3000, 3000).selectExpr("xxhash64(id) AS row", "id", "'x' AS text")
    wanted = rows.filter("id % 7 = 0").select("row")
    left = sieved(rows, wanted, "row")
    assert left.columns == rows.columns
    assert left.join(wanted, "row").count() == wanted.count()
    assert left.count() < wanted.count() + 20
    assert sieved(rows, wanted.limit(0), "row").count() == 0
