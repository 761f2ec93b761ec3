import random
from collections import Counter

import numpy as np
import pytest

from recorte.llm.anchors import gram_hashes
from recorte.llm.repeats import remove_repeats
from recorte.llm.suffixes import repeated_starts
from tests.llm.builders import documents

RNG = random.Random(6)


def noise(n, letters="abcdefgé"):
    return "".join(RNG.choice(letters) for _ in range(n))


def plain_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("gram", [1, 5, 128, 384, 400])
def test_anchor_hashes_depend_on_their_gram_alone(gram):
    data = np.frombuffer((noise(gram + 40) * 2).encode(), np.uint8)
    hashes, seen = gram_hashes(data, gram), {}
    assert len(hashes) == len(data) - gram + 1
    for i, h in enumerate(hashes.tolist()):
        assert seen.setdefault(data[i:i + gram].tobytes(), h) == h
    assert len(set(seen.values())) == len(seen)


def test_a_phrase_in_many_documents_is_no_repeat_but_longer_passages_in_it_are(spark):
    phrase, passage = noise(390), noise(30)
    texts = [noise(60) + phrase + noise(60) for _ in range(40)] + [phrase + passage, noise(50) + phrase + passage + noise(9)]
    got = {r.record.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept))
           for r in remove_repeats(documents(spark, texts), most_variants=3).collect()}
    assert [got[i] for i in range(len(texts))] == plain_removal(texts, 400)


@pytest.mark.parametrize("length", [8, 9, 20])
def test_repeated_starts_equal_a_count(length):
    for _ in range(60):
        base = noise(60, "ab").encode()
        texts = [noise(RNG.randint(0, 40), "abc").encode() + base[RNG.randint(0, 30):RNG.randint(30, 60)]
                 for _ in range(RNG.randint(1, 5))]
        seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
        want = [i + length <= len(t) and seen[t[i:i + length]] > 1 for t in texts for i in range(len(t) + 1)]
        assert repeated_starts(texts, length).tolist() == want


@pytest.mark.parametrize("most_variants", [1500, 2])
def test_bytes_removed_equal_a_plain_count(spark, most_variants):
    passage, edge = noise(700), noise(340, "xyz")
    page = noise(2500)
    texts = [passage, passage, noise(300) + passage + noise(500), page, page[:1200] + "#" + page[1200:], page[300:],
             edge + noise(50), noise(20) + edge, "a" * 1500, None, "", noise(399), page[:335] + "é", noise(90) + page[:335] + "é"]
    texts += [noise(RNG.randint(0, 200)) + passage[RNG.randint(0, 200):RNG.randint(500, 700)] + noise(30) for _ in range(12)]
    docs = documents(spark, texts).withColumnRenamed("lang", "spans").repartition(3)
    got = {r.record.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeats(docs, most_variants=most_variants).collect()}
    assert [got[i] for i in range(len(texts))] == plain_removal(texts, 400)


def test_repeated_rows_and_empty_table(spark):
    text = noise(450)
    docs = documents(spark, [text, text, text[:100]], ids=[None, None, 3])
    assert sorted(len(r.kept) for r in remove_repeats(docs).collect()) == [0, 0, len(text[:100].encode())]
    assert remove_repeats(docs.limit(0)).count() == 0
