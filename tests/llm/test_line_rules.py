import re
from collections import Counter

import pytest

from recorte.llm.line_rules import clean_lines
from tests.llm.builders import documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "\n".join(" ".join(f"word{i}{c}" for c in "abcdefghijkl") + "." for i in range(6))
TEXTS = [
    None, "", " \n\t", "one", "a b c a b c", "a a a a a a a", "x y z\nx y z\n\nx y z\n",
    PROSE, PROSE + "\nHome | News | About | Contact",
    "Home | News | Shop | Contact\n" * 3 + " ".join(f"Item{i} | Entry{i} |" for i in range(60)),
    " ".join(f"W{i}!!" for i in range(80)) + ".",
    "é ü $5 #tag <b>" * 12, "wide space   only\x1ftabs", "long " * 3000 + "end.",
]


def brute_force(text):
    words = WORDS.findall(text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_statistics_equal_a_plain_count(spark):
    got = {r.record.doc_id: r for r in clean_lines(documents(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute_force(text), text


@pytest.mark.parametrize("at, kept", [(7, True), (8, True), (9, False), (10, False), (0, False), (1, False)])
def test_verdicts(spark, at, kept):
    r = clean_lines(documents(spark, [TEXTS[at]])).first()
    assert r.kept is kept
    if at == 8:
        assert r.cleaned == TEXTS[7]
    if at == 0:
        assert r.cleaned is None


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, [TEXTS[7]] * 2, ids=[1, 1]).withColumnRenamed("lang", "kept")
    assert [r.kept for r in clean_lines(docs).collect()] == [True, True]
    assert clean_lines(docs.limit(0)).count() == 0
