"""Toxicity by a weighted finite-state grammar over clauses.

One transducer tags the words of a clause as insult, threat, target, negation or reported speech; a second
one walks over the tags and puts each insult or threat on one of four paths: plain, aimed at a
target, negated, or reported. A path's weight, the weights of the insulting words and the intercept come from
labelled documents. A document is scored by its matched clauses: the same word counts differently in
"you are ...", in "nobody is ..." and in "she wrote ...".

Insults are learned as words or word beginnings, so that inflected forms of a stem match.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000
TERMS = 4_000
STEMS = (4, 5, 6)
LEAST_SUPPORT = 3
LEAST_ODDS = 8.0
THRESHOLD = 0.7

# Function words of English, French, German and Spanish that steer the paths.
# Threats are verbs, given by stem, with the endings of their language.
_VERBS = [
    ("kill hurt destroy beat burn crush shoot stab stabb", "- s es ed en ing"),
    ("tu frapp", "er e es ez ent é erai era"),
    ("töt schlag", "en e et t te ten"),
    ("mat golpe", "ar o a as an é aré ará ando"),
]
THREATS = frozenset(stem + end.strip("-") for stems, ends in _VERBS for stem in stems.split() for end in ends.split())
TARGETS = frozenset(
    "you your yours yourself he she they them him tu vous toi ton votre elle ils du dich dein ihr euch sie tú usted ustedes ellos".split()
)
NEGATIONS = frozenset("not no never nobody isn't aren't without pas jamais aucun nicht kein keine nie nunca nadie ningún".split())
REPORTS = frozenset(
    "said says wrote quoted claimed called reported dit écrit selon sagte schrieb laut dijo escribió según".split()
)

_STEERING = {word: tag for tag, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for word in words}

PATHS = ("plain", "aimed", "negated", "reported")
# Weights expected before learning (intercept, then the paths), and how firmly. What is negated or reported says
# little about the writer, and few labelled documents show it, so these paths keep close to a low weight.
EXPECTED = (0.0, 3.0, 3.5, 0.5, 0.5)
FIRMNESS = (0.05, 0.05, 0.05, 20.0, 20.0)
# The second transducer: (state, tag) -> state; insults and threats are weighed in the state reached.
_MOVES = {
    ("plain", "target"): "aimed", ("plain", "negation"): "negated", ("plain", "report"): "reported",
    ("aimed", "negation"): "negated", ("aimed", "report"): "reported",
    ("negated", "report"): "reported",
}
_CLAUSE = re.compile(r"[.,;:!?\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def _heads(words: set[str]) -> set[str]:
    return {word[:n] for word in words for n in STEMS}


@dataclass
class ClauseGrammar:
    """Learned weights: ``insults`` by word or beginning (with a trailing ``*``)."""

    insults: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.array([-4.0, 3.0, 3.5, 1.0, 1.0]))

    def __post_init__(self):
        self._stems = {term[:-1] for term in self.insults if term.endswith("*")}

    def _insult(self, word: str) -> float:
        found = [self.insults.get(word, 0.0)]
        found += [self.insults.get(word[:n] + "*", 0.0) for n in STEMS]
        return max(found)

    def _tag(self, word: str) -> tuple[str, float]:
        # A word that steers the path is never an insult itself, however often it stands beside one.
        if word in _STEERING:
            return _STEERING[word], 1.0
        weight = self._insult(word)
        if weight:
            return "insult", weight
        return ("threat", 1.0) if word in THREATS else ("other", 0.0)

    def paths(self, text: str | None) -> np.ndarray:
        """Summed weights of the matched clauses by path, on a logarithmic scale."""
        sums = dict.fromkeys(PATHS, 0.0)
        lower = (text or "").lower()
        words = set(_WORD.findall(lower))
        if not (self.insults.keys() & words or self._stems & _heads(words) or THREATS & words):
            return np.zeros(len(PATHS))
        for clause in _CLAUSE.split(lower):
            state, held = "plain", []
            for word in _WORD.findall(clause):
                tag, weight = self._tag(word)
                state = _MOVES.get((state, tag), state)
                if tag == "insult" or tag == "threat":
                    held.append((tag, weight))
            if held and (state == "aimed" or any(tag == "insult" for tag, _ in held)):
                sums[state] += sum(weight for _, weight in held)
        return np.log1p([sums[path] for path in PATHS])

    def score(self, text: str | None) -> float:
        """Probability that a document is toxic."""
        x = float(self.weights[0] + self.weights[1:] @ self.paths(text))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))

    def fit(self, paths: np.ndarray, toxic: np.ndarray) -> None:
        """Penalised logistic regression of the path weights by Newton steps."""
        x = np.column_stack([np.ones(len(paths)), paths])
        w, prior = np.zeros(x.shape[1]), np.array(EXPECTED)
        ridge = np.diag(FIRMNESS)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ (w - prior))
            w += np.clip(step, -2, 2)
            if np.abs(step).max() < 1e-6:
                break
        self.weights = w


def sample_labelled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text, toxic`` for about ``SAMPLE`` distinct texts of ``docs`` that ``labels (id, toxic)`` covers.

    Ids and hashes of the texts are joined with the labels and sampled first; only the texts that were picked are carried on.
    Where equal texts have different labels, each label counts. Null texts and labels are passed over.
    """
    text_hash = F.xxhash64(text_col).alias("hash")
    known = labels.where("toxic is not null").select(F.col(id_col).alias("id"), (F.col("toxic") > 0).cast("int").alias("toxic"))
    texts = docs.where(F.col(text_col).isNotNull())
    distinct = (
        texts.select(F.col(id_col).alias("id"), text_hash).join(known, "id")
        .groupBy("hash", "toxic").agg(F.min("id").alias("id")).checkpoint()
    )
    draw = F.pmod(F.xxhash64("hash"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    picked = distinct.where(draw < min(1.0, SAMPLE / max(1, distinct.count())))
    whole = texts.select(F.col(id_col).alias("id"), text_hash, F.col(text_col).alias("text"))
    # About ``SAMPLE`` ids at most are broadcast.
    return whole.join(F.broadcast(picked), ["id", "hash"]).select("text", "toxic").distinct().checkpoint()


def learn_grammar(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic") -> ClauseGrammar:
    """A grammar from the distinct labelled texts, of which a hash picks about ``SAMPLE``.

    Words and word beginnings become insults if at least ``LEAST_SUPPORT`` toxic documents hold them and they are
    ``LEAST_ODDS`` times as frequent there as in the others; the best ``TERMS`` are kept. Rows without a text
    or a label are passed over. Without toxic and clean rows the grammar knows threats only.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(toxic_col).isNotNull()).select(
        F.col(text_col).alias("text"), (F.col(toxic_col) > 0).cast("int").alias("toxic")
    )
    total = rows.agg(F.count_distinct(F.xxhash64("text"), "toxic")).first()[0]
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.where(draw < min(1.0, SAMPLE / max(1, total))).distinct().checkpoint()
    found = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(found) < 2:
        return ClauseGrammar()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    heads = [F.expr(f"transform(filter(words, w -> length(w) >= {n}), w -> concat(left(w, {n}), '*'))") for n in STEMS]
    terms = sample.withColumn("words", words).select(
        "toxic", F.explode(F.array_distinct(F.concat("words", *heads))).alias("term")
    )
    odds = (F.col("bad") / found[1]) / ((F.col("all") - F.col("bad") + 0.5) / found[0])
    best = (
        terms.groupBy("term").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all"))
        .where(F.col("bad") >= LEAST_SUPPORT).withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS)
        .orderBy(F.desc(F.col("bad") * F.log("odds")), "term").limit(TERMS).collect()
    )
    grammar = ClauseGrammar({r["term"]: min(3.0, math.log(r["odds"]) / 2) for r in best})

    @F.pandas_udf("array<double>")
    def clause_paths(texts: pd.Series) -> pd.Series:
        return texts.map(grammar.paths)

    features = sample.select("toxic", clause_paths("text").alias("paths")).collect()
    grammar.fit(np.array([r["paths"] for r in features]), np.array([r["toxic"] for r in features], float))
    return grammar


def score_toxicity(docs: DataFrame, grammar: ClauseGrammar, text_col: str = "text") -> DataFrame:
    """Every input row with ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on).

    They replace columns of these names. Whole texts are read; null and empty texts match no clause and get the
    score of a text without findings, as do repeated rows alike.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(grammar.score).astype(float)

    scored = docs.withColumn("score", score(F.col(text_col)))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
