import random

import numpy as np

from recorte.llm import decontamination
from recorte.llm.decontamination import PIECE, PassageIndex, aligned, folded, with_leaks
from tests.llm.builders import documents

RNG = random.Random(11)


def prose(words):
    return " ".join("".join(RNG.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(RNG.randint(2, 9))) for _ in range(words))


ITEM = prose(40)


def least_edits(piece, text):
    """Edit distance of the piece to its best place in the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(piece, 1):
        before, row = row, [i] + [0] * len(text)
        for j, t in enumerate(text, 1):
            row[j] = min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (p != t))
    return min(row)


def edited(text, n):
    chars = list(text)
    for _ in range(n):
        at = RNG.randrange(len(chars))
        chars[at:at + 1] = RNG.choice([[], ["q"], [chars[at], "q"]])
    return "".join(chars)


def test_alignment_equals_the_full_table():
    for n in range(40):
        piece = prose(12)[:60]
        text = prose(8)[:40] + edited(piece, n % 8) + prose(5)
        found = aligned(folded(piece)[0], folded(text)[0], 34, 12, 6)
        want = least_edits(folded(piece)[0].tolist(), folded(text)[0].tolist())
        assert (found[2] if found else None) == (want if want <= 6 else None)


def test_no_place_within_the_budget_is_missed():
    index = PassageIndex([("7", ITEM[:PIECE])])
    for n in range(60):
        text = prose(30) + " " + edited(ITEM[:PIECE], n % 9) + " " + prose(30)
        near = least_edits(folded(ITEM[:PIECE])[0].tolist(), folded(text)[0].tolist())
        assert bool(index.search(text)) == (near <= index.budgets[0])


def test_excerpts_of_thirteen_words_are_found_from_every_offset():
    before, after = prose(40), prose(40)
    short = " ".join(w[:1 + i % 4] for i, w in enumerate(prose(60).split()))
    for item in (prose(60), short):
        index, words = PassageIndex([("7", item)]), item.split()
        for at in range(len(words) - 12):
            excerpt = " ".join(words[at:at + 13])
            found = index.search(f"{before} {excerpt} {after}")
            assert len(found) == 1 and found[0][1] < len(before) + len(excerpt) and found[0][2] > len(before) + 1
    assert not index.search(f"{before} {' '.join(words[:6])} {after}")


def test_leaks_in_documents(spark):
    clean = prose(200)
    texts = [clean, f"{clean} {ITEM} {clean}", ITEM.upper().replace(" ", ",\n"), ITEM[60:200], None, "", "é" * 50_000, ITEM + "\n" + clean + "\n" + ITEM]
    bench = spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (4, "short")], "item_id long, text string")
    docs = documents(spark, texts).withColumnRenamed("lang", "leaks")
    for block in (4_000_000, 3):
        got = {r.record.doc_id: r.leaks for r in with_leaks(docs, bench, block_chars=block).collect()}
        assert [len(got[i]) for i in range(8)] == [0, 1, 1, 1, 0, 0, 0, 2]
        leak = got[1][0]
        assert texts[1][leak.start:leak.end] == ITEM and (leak.item_id, leak.edits) == ("1", 0)
    assert {len(r.leaks) for r in with_leaks(docs, bench.limit(0)).collect()} == {0}
    assert with_leaks(docs.limit(0), bench).count() == 0


def test_leaks_of_a_block_are_written_before_the_next_is_built(spark, monkeypatch):
    steps = []

    def noted(name):
        step = getattr(decontamination, name)
        monkeypatch.setattr(decontamination, name, lambda *args: steps.append(name) or step(*args))

    noted("passage_finder")
    noted("written")
    items = [prose(20) for _ in range(6)]
    bench = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    docs = documents(spark, [" ".join(items), " ".join(items), items[0], prose(50), None])
    got = {r.record.doc_id: sorted(int(x.item_id) for x in r.leaks) for r in with_leaks(docs, bench, block_chars=300).collect()}
    assert got == {0: [0, 0, 1, 2, 3, 4, 5], 1: [0, 0, 1, 2, 3, 4, 5], 2: [0, 0], 3: [], 4: []}
    assert len(steps) > 2 and steps == ["passage_finder", "written"] * (len(steps) // 2)


def test_folding_keeps_positions():
    chars, at = folded("  Ab--C\U0001F600 ß")
    assert "".join(map(chr, chars)) == " ab c\U0001F600 ß" or "".join(map(chr, chars)).strip() == "ab c\U0001F600 ß"
    assert np.all(np.diff(at) > 0)
