import math
import random

import pytest
from pyspark.sql import functions as F

from recorte.llm.token_counts import UNKNOWN, WORD_START, ForwardTrie, token_counter, zipf_scores
from tests.llm.builders import documents

PIECES = [WORD_START, "a", "b", "c", "ab", WORD_START + "a", "bc", "abc", "ca", "cab", WORD_START + "ab", "aa", "aaa"]


def best_by_enumeration(word, scores):
    """The top score over every way to cut the word, and the token numbers that reach it."""
    worst = min(scores.values()) - UNKNOWN
    results = []
    for cuts in range(1 << (len(word) - 1)):
        at = [0, *(i for i in range(1, len(word)) if cuts >> (i - 1) & 1), len(word)]
        parts = [word[a:b] for a, b in zip(at, at[1:])]
        if all(p in scores or len(p) == 1 for p in parts):
            results.append((sum(scores.get(p, worst) for p in parts), sum(1 if p in scores else len(p.encode()) for p in parts)))
    top = max(s for s, _ in results)
    return {n for s, n in results if math.isclose(s, top)}


def test_counts_are_those_of_the_best_segmentation():
    scores, rng = zipf_scores(PIECES), random.Random(4)
    trie, tiny = ForwardTrie(scores), ForwardTrie(scores, max_nodes=20)
    for _ in range(400):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(1, 9)))
        word = WORD_START + word
        assert trie.count(word) in best_by_enumeration(word, scores)
        assert tiny.count(word) == trie.count(word)


def test_shared_prefixes_are_computed_once():
    trie = ForwardTrie(zipf_scores(PIECES))
    for word in ("abcab", "abcaa", "abc"):
        trie.count(WORD_START + word)
    assert len(trie.best) == 1 + len(WORD_START + "abcab") + 1


@pytest.mark.parametrize("text, tokens", [
    ("ab", 1), ("ab ab", 2), ("ab\nab", 3), ("ab\n\n\tab", 5), ("\n\n", 3), ("ab     ab", 3), ("ab\n    ab", 4), ("ab ", 2),
])
def test_white_space_has_tokens(text, tokens):
    trie = ForwardTrie(zipf_scores([WORD_START + "ab", "ab", WORD_START, WORD_START * 4, WORD_START * 3]))
    assert trie.count_text(text) == tokens


@pytest.mark.parametrize("scores", [zipf_scores(PIECES), {}])
def test_documents(spark, scores):
    texts = [None, "", " \n", "ab ab", "a" * 100_000, "ab ab"]
    count = token_counter(spark, scores)
    got = [r[0] for r in documents(spark, texts).orderBy("doc_id").select(count(F.col("text"))).collect()]
    trie = ForwardTrie(scores)
    ab = trie.count(WORD_START + "ab")
    assert got == [0, 0, trie.count(WORD_START * 2) + 1, 2 * ab, trie.count(WORD_START + "a" * 100_000), 2 * ab]
    assert documents(spark, texts).limit(0).select(count(F.col("text"))).count() == 0
