"""What the queries return for whole tables, against plain versions of the same rules."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from recorte.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def documents(spark, odd):
    return {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def texts(documents):
    return {i: r.text or "" for i, r in documents.items()}


def _rows(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_repeated_passages(spark, odd, texts):
    length = 400
    data = {i: t.encode() for i, t in texts.items()}
    seen = Counter(hash(d[k:k + length]) for d in data.values() for k in range(len(d) - length + 1))
    expected = {}
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, np.int64)
        for k in range(len(d) - length + 1):
            if seen[hash(d[k:k + length])] > 1:
                gone[k] += 1
                gone[k + length] -= 1
        removed = np.cumsum(gone)[:-1] > 0
        kept = bytes(np.frombuffer(d, np.uint8)[~removed])
        spans = int(np.count_nonzero(np.diff(np.concatenate([[0], removed.astype(int)])) == 1))
        expected[i] = len(d), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest()
    assert _rows(queries.repeated_passages(spark, odd), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_source_mix(spark, odd, documents, texts):
    size = {i: len(WORD.findall(t)) for i, t in texts.items()}
    held = defaultdict(int)
    for i, r in documents.items():
        held[r.source] += size[i]
    order = sorted(held, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, free, left = {}, set(held), sum(held.values())
    while True:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 3 * held[s]}
        if not full:
            target |= share
            break
        target |= {s: 3 * held[s] for s in full}
        left, free = left - sum(3 * held[s] for s in full), free - full
    got = queries.source_mix(spark, odd).collect()
    assert {r.doc_id: (r.size, r.source_size) for r in got} == {i: (size[i], held[r.source]) for i, r in documents.items()}
    taken = defaultdict(int)
    for r in got:
        assert r.target == pytest.approx(target[documents[r.doc_id].source]) and r.taken <= 3 * r.size
        taken[documents[r.doc_id].source] += r.taken
    assert sum(taken.values()) == pytest.approx(sum(held.values()), rel=0.05)
    assert {(r.doc_id, r.taken) for r in queries.source_mix(spark, odd).collect()} == {(r.doc_id, r.taken) for r in got}


def test_line_quality(spark, odd, texts):
    expected = {}
    for i, t in texts.items():
        words, lines = WORD.findall(t), [line for line in t.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)),
                       len(repeated), failed)
    got = queries.line_quality(spark, odd)
    assert _rows(got, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert got.filter("base_failed AND kept").isEmpty()


def test_secret_spans(spark, odd, texts):
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    kinds = [("assign", assign, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 20), ("hex", re.compile("[0-9a-f]+"), 24)]
    expected = {}
    for i, t in texts.items():
        found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, pattern, least) in enumerate(kinds)
                 for m in pattern.finditer(t) if len(m.group(m.lastindex or 0)) >= least]
        counts = Counter(rank for _, rank, _ in found)
        expected[i] = (*(counts[k] for k in range(3)), hashlib.sha256(",".join(s for *_, s in sorted(found)).encode()).hexdigest())
    assert _rows(queries.secret_spans(spark, odd), "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_shuffled_shards(spark, odd, texts):
    got = queries.shuffled_shards(spark, odd)
    assert _rows(got, "size", "text_crc32") == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    slots = defaultdict(list)
    for r in got.collect():
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_near_duplicate_classes(spark, odd, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = {i: WORD.findall(t.translate(lower)) for i, t in texts.items()}
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}
    holders = defaultdict(list)
    for i, shingles in sets.items():
        for s in shingles:
            holders[s].append(i)
    shared = Counter((a, b) for ids in holders.values() for k, a in enumerate(ids) for b in ids[k + 1:])
    least = {i: i for i in sets}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i
    for (a, b), n in shared.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((root(a), root(b)))
            least[b] = a
    assert _rows(queries.near_duplicate_classes(spark, odd), "n_shingles", "component_id") == {i: (len(sets[i]), root(i)) for i in sets}


@pytest.fixture(scope="module")
def embeddings(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    sound = [r for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    assert len(sound) < len(rows)
    return np.array([r.vec_id for r in sound]), np.array([r.embedding for r in sound], float)


def test_nearest_embeddings(spark, odd, embeddings):
    ids, vectors = embeddings
    numbers = np.floor(64 * vectors).astype(int)
    expected = set()
    for q in np.flatnonzero(ids % 20 == 0):
        scores = numbers @ numbers[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:20]
        expected |= {(ids[q], k + 1, ids[j], scores[j]) for k, j in enumerate(best)}
    assert {tuple(r) for r in queries.nearest_embeddings(spark, odd).collect()} == expected


def test_whitened_embeddings(spark, odd, embeddings):
    ids, vectors = embeddings
    x = np.floor(1024 * vectors).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1][:, :8]
    white = (x - sums / n) @ directions / np.sqrt(values[:8])
    got = {(r.vec_id, r.component): r for r in queries.whitened_embeddings(spark, odd).collect()}
    assert set(got) == {(i, k) for i in ids for k in range(1, 9)}
    found = np.array([[got[i, k].whitened for k in range(1, 9)] for i in ids])
    assert np.allclose(found, white * np.sign((found * white).sum(axis=0)), atol=1e-8)
    assert [got[i, 1].deviation for i in ids] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose([got[ids[0], k].explained for k in range(1, 9)], values[:8] / values.sum())
    assert {r.n for r in got.values()} == {n} and max(r.identity_error for r in got.values()) < 1e-9
