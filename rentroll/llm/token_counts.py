"""Token counts under a unigram vocabulary, by dynamic programming over a trie of words.

A text is as long as the tokens of its best segmentation: the pieces whose summed scores are
highest. Words repeat and share beginnings, so the distinct new words of a batch are sorted, which
is the order of a depth-first walk of their trie, and the best score and token count of each prefix
are computed once for all words below it. The counts at the ends of words are remembered.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_KEPT = 700_000
BYTE_SCORE = -25.0
_START = "▁"


class UnigramCounter:
    """Counts tokens with the pieces of a SentencePiece model.

    A piece scores the logarithm of its share under Zipf's law by its place in the vocabulary.
    Characters without a piece count one token for each of their bytes.
    """

    _loaded: dict[str, "UnigramCounter"] = {}

    def __init__(self, pieces: list[str]):
        self.scores: dict[str, float] = {}
        for place, piece in enumerate(pieces, start=2):
            self.scores.setdefault(piece, -math.log(place))
        lengths: dict[str, set[int]] = {}
        for piece in self.scores:
            if len(piece) > 1:
                lengths.setdefault(piece[-2:], set()).add(len(piece))
        self.lengths = {tail: (1, *sorted(own)) for tail, own in lengths.items()}
        self.known: dict[str, int] = {}

    @classmethod
    def load(cls, path: str) -> "UnigramCounter":
        if path not in cls._loaded:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
            cls._loaded[path] = cls([model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)])
        return cls._loaded[path]

    def _learn(self, words: set[str]) -> None:
        scores, lengths = self.scores, self.lengths
        best, tokens, last = [0.0], [0], ""
        for word in sorted(words):
            path = _START + word
            shared = 0
            for a, b in zip(path, last):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(path) + 1):
                size = 1 if path[end - 1] < "\x80" else len(path[end - 1].encode("utf-8", "replace"))
                top, count = best[end - 1] + size * BYTE_SCORE, tokens[end - 1] + size
                for length in lengths.get(path[max(0, end - 2) : end], (1,)):
                    start = end - length
                    if start < 0:
                        break
                    score = scores.get(path[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            self.known[word] = tokens[-1]
            last = path

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; null counts as empty."""
        words = [(text or "").split() for text in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > WORDS_KEPT:
            self.known.clear()
            new = set().union(*words)
        self._learn(new)
        return [sum(map(self.known.__getitem__, own)) for own in words]


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Every input row with ``n_tokens``, which replaces a column of that name.

    Null, empty and blank texts have no tokens. ``model_file`` has to be readable under the same path on
    every machine.
    """

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        counter = UnigramCounter.load(model_file)
        counts: list[int] = []
        for i in range(0, len(texts), 500):
            counts += counter.count(texts.iloc[i : i + 500].tolist())
        return pd.Series(counts, dtype="int64")

    return docs.withColumn("n_tokens", tokens(F.col(text_col)))
