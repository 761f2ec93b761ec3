"""Count the tokens of documents under a unigram vocabulary.

The best segmentation of a word is found from left to right, and the best score
of a prefix depends on that prefix alone. Distinct words are therefore put into
a trie whose nodes keep this score, so words with a common beginning share the
work, and the nodes where words end hold their token counts. White space is text
like any other: spaces belong to the word they precede, and line feeds and tabs
stand by themselves. Each task has a
trie of its own, begun anew when it reaches a bound: memory stays bounded, and
nothing is shuffled.
"""

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How much worse than the rarest piece a character outside the vocabulary scores.
UNKNOWN = 10.0
#: Stands for a space, and for the start of the text.
WORD_START = "▁"
#: No piece of the vocabulary reaches from one part into the next.
PART = re.compile(f"{WORD_START}*[^{WORD_START}\n\t]+|{WORD_START}+|[\n\t]+")
MISSING = object()


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities by Zipf's law for pieces listed from frequent to rare."""
    total = math.log(sum(1 / (r + 1) for r in range(len(pieces)))) if pieces else 0.0
    scores: dict[str, float] = {}
    for rank, piece in enumerate(pieces):
        scores.setdefault(piece, -math.log(rank + 1) - total)
    return scores


def model_scores(path: str) -> dict[str, float]:
    """Scores of a SentencePiece model's ordinary pieces.

    A unigram model brings log-probabilities. A merge model only ranks its
    pieces, which then get those of Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    ranked = all(s == round(s) for s in scores.values())
    return zipf_scores(sorted(scores, key=lambda p: -scores[p])) if ranked else scores


class ForwardTrie:
    """Token counts of words, with forward scores computed once for each shared prefix."""

    def __init__(self, scores: dict[str, float], max_nodes: int = 500_000):
        self.scores, self.max_nodes = scores, max_nodes
        #: Every ending of a piece, with its score if it is a piece itself: no piece ends a
        #: prefix whose last characters are missing here.
        self.endings: dict[str, float | None] = {p[k:]: None for p in scores for k in range(len(p))} | scores
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN
        self.clear()

    def clear(self) -> None:
        self.children: dict[int, int] = {}
        self.best, self.tokens = [0.0], [0]
        self.counts: dict[str, int] = {}

    def count_text(self, text: str) -> int:
        """Tokens of a whole text, white space included; an empty one has none."""
        return sum(map(self.count, PART.findall(WORD_START + text.replace(" ", WORD_START)))) if text else 0

    def count(self, word: str) -> int:
        """Tokens of the best segmentation; of equal ones, that with the shortest last piece."""
        known = self.counts.get(word)
        if known is None:
            if len(self.best) > self.max_nodes:
                self.clear()
            known = self.counts[word] = self._insert(word)
        return known

    def _insert(self, word: str) -> int:
        path, children, best, tokens, scores = [0], self.children, self.best, self.tokens, self.scores
        endings = self.endings
        for i, character in enumerate(word, 1):
            edge = path[-1] << 21 | ord(character)
            node = children.get(edge)
            if node is None:
                top = best[path[-1]] + scores.get(character, self.unknown)
                n = tokens[path[-1]] + (1 if character in scores else len(character.encode("utf-8", "surrogatepass")))
                for start in range(i - 2, -1, -1):
                    score = endings.get(word[start:i], MISSING)
                    if score is MISSING:
                        break
                    if score is not None and best[path[start]] + score > top:
                        top, n = best[path[start]] + score, tokens[path[start]] + 1
                node = children[edge] = len(best)
                best.append(top)
                tokens.append(n)
            path.append(node)
        return tokens[path[-1]]


def token_counter(spark: SparkSession, scores: dict[str, float], max_nodes: int = 500_000):
    """A column function: the number of tokens of a text.

    Spaces, line feeds and tabs count too; characters outside the vocabulary
    count as their bytes. Null and empty texts have no tokens. A word of any length is counted whole. `scores` is broadcast: its
    size is that of the vocabulary.
    """
    shared = spark.sparkContext.broadcast(scores)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = ForwardTrie(shared.value, max_nodes)
        for texts in batches:
            yield texts.map(lambda t: trie.count_text(t) if t else 0).astype("int64")

    def count(text: Column) -> Column:
        return tokens(text)

    return count
