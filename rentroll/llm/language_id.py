"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in windows of ``WINDOW`` bytes, forwards and backwards, gives every position a
probability for each language, and a document gets the mean over all its positions. It is trained with
numpy by backpropagation through time on a bounded, balanced sample of labelled documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNITS = 8
WINDOW = 64
SAMPLE_PER_LANGUAGE = 1500
PASSES = 12
BATCH = 256
RATE = 0.02
UNKNOWN = "und"


class ByteTagger:
    """The network. ``forward`` and ``backward`` each hold input, recurrent and output weights."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.languages = languages
        self.forward, self.backward = (
            {
                "input": draw(3, 256, UNITS, scale=0.3),
                "state": draw(3, UNITS, UNITS, scale=UNITS**-0.5),
                "out": draw(len(languages), UNITS, scale=UNITS**-0.5),
            }
            for _ in range(2)
        )
        self.bias = np.zeros((len(languages), 1), np.float32)

    @staticmethod
    def _run(w: dict[str, np.ndarray], steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Output scores (step, language, window) of one direction."""
        n = steps.shape[1]
        h = np.zeros((n, UNITS), np.float32)
        scores = np.empty((len(steps), len(w["out"]), n), np.float32)
        rows = [np.ascontiguousarray(part).view(f"V{4 * UNITS}").ravel() for part in w["input"]]
        for t, x in enumerate(steps):
            update, reset, new = (part.take(x).view(np.float32).reshape(n, UNITS) for part in rows)
            for gate, state in ((update, w["state"][0]), (reset, w["state"][1])):
                gate += h @ state
                np.negative(gate, out=gate)
                np.exp(gate, out=gate)
                gate += 1
                np.reciprocal(gate, out=gate)
            recurrent = h @ w["state"][2]
            new += reset * recurrent
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((h, update, reset, new, recurrent))
            h = h + update * (new - h)
            np.matmul(w["out"], h.T, out=scores[t])
        return scores

    def probabilities(self, steps: np.ndarray) -> np.ndarray:
        """(step, language, window) for bytes given as (step, window)."""
        scores = self._run(self.forward, steps)
        scores += self._run(self.backward, steps[::-1])[::-1]
        scores += self.bias
        np.clip(scores, -30, 30, out=scores)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def _gradient(self, w: dict[str, np.ndarray], steps: np.ndarray, kept: list, error: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of one direction."""
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        carried = np.zeros_like(kept[0][0])
        inputs = np.empty((3, len(steps), *carried.shape), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            h, update, reset, new, recurrent = kept[t]
            after = h + update * (new - h)
            grad["out"] += error[t] @ after
            dh = carried + error[t].T @ w["out"]
            dnew = dh * update * (1 - new * new)
            parts = (dh * (new - h) * update * (1 - update), dnew * recurrent * reset * (1 - reset), dnew * reset)
            inputs[0, t], inputs[1, t], inputs[2, t] = parts[0], parts[1], dnew
            carried = dh * (1 - update)
            for gate, part in enumerate(parts):
                grad["state"][gate] += h.T @ part
                carried += part @ w["state"][gate].T
        read = steps.ravel()
        for gate in range(3):
            flat = inputs[gate].reshape(-1, UNITS)
            for unit in range(UNITS):
                grad["input"][gate, :, unit] = np.bincount(read, flat[:, unit], minlength=256)
        return grad

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 7) -> None:
        """Adam steps on the cross entropy of every position; windows are (n, WINDOW) bytes."""
        rng = np.random.default_rng(seed)
        weights = [(d, k) for d in (self.forward, self.backward) for k in d]
        first = [np.zeros_like(d[k]) for d, k in weights]
        second = [np.zeros_like(d[k]) for d, k in weights]
        step, total = 0, PASSES * -(-len(windows) // BATCH)
        for _ in range(PASSES):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), BATCH):
                own = order[i : i + BATCH]
                steps = np.ascontiguousarray(windows[own].T)
                ahead, back = [], []
                scores = self._run(self.forward, steps, ahead) + self._run(self.backward, steps[::-1], back)[::-1] + self.bias
                scores = np.exp(scores - scores.max(axis=1, keepdims=True))
                error = scores / scores.sum(axis=1, keepdims=True)
                error[:, labels[own], np.arange(len(own))] -= 1
                error /= len(own) * len(steps)
                gradients = [
                    *self._gradient(self.forward, steps, ahead, error).values(),
                    *self._gradient(self.backward, steps[::-1], back, error[::-1]).values(),
                ]
                step += 1
                rate = RATE * min(1, 2 * (1 - step / (total + 1)))
                self.bias -= 10 * rate * error.sum(axis=(0, 2))[:, None]
                for (d, k), g, m, v in zip(weights, gradients, first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    d[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and probability of each text; ``und`` and 0 without a letter."""
        raw = [t.encode("utf-8", "replace") if t and any(map(str.isalpha, t)) else b"" for t in texts]
        sizes = np.array([len(r) for r in raw], np.int64)
        spans = -(-sizes // WINDOW)
        found: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(texts)
        if not spans.sum():
            return found
        padded = b"".join(r.ljust(int(n) * WINDOW, b"\0") for r, n in zip(raw, spans))
        windows = np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)
        sums = np.empty((len(windows), len(self.languages)))
        for i in range(0, len(windows), 2048):
            steps = np.ascontiguousarray(windows[i : i + 2048].T)
            p = self.probabilities(steps)
            p *= (steps != 0)[:, None, :]
            sums[i : i + 2048] = p.sum(axis=0).T
        own = np.flatnonzero(spans)
        pooled = np.add.reduceat(sums, np.r_[0, np.cumsum(spans[own])[:-1]])
        pooled /= pooled.sum(axis=1, keepdims=True) + 1e-12
        for doc, p in zip(own, pooled):
            found[doc] = (self.languages[int(p.argmax())], float(min(1.0, p.max())))
        return found


def train_tagger(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ByteTagger | None:
    """A network trained on about ``SAMPLE_PER_LANGUAGE`` distinct texts of each language.

    Rows without a language or a letter are passed over; a hash of the text picks the sample, so
    reruns agree, and copies of a text count once. Two windows are read from each picked document. Without labelled rows there is no network.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, SAMPLE_PER_LANGUAGE / counts[k]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int")
    picked = rows.where(draw < share[F.col("lang")]).select(
        "lang",
        F.xxhash64("text").alias("hash"),
        F.array(F.substring("text", 1, WINDOW), F.col("text").substr(place + 1, F.lit(WINDOW))).alias("parts"),
    ).distinct()
    samples = sorted((r["lang"], part) for r in picked.collect() for part in r["parts"] if part)
    windows = np.frombuffer(
        b"".join(part.encode("utf-8", "replace")[:WINDOW].ljust(WINDOW, b"\0") for _, part in samples), np.uint8
    ).reshape(-1, WINDOW)
    tagger = ByteTagger(languages)
    tagger.train(windows, np.array([languages.index(lang) for lang, _ in samples]))
    return tagger


def identify_languages(docs: DataFrame, tagger: ByteTagger | None, text_col: str = "text") -> DataFrame:
    """Every input row with ``lang_pred`` and ``score``, which replace columns of these names.

    Texts are read whole. A null text or one without a letter is ``und`` with score 0, as is
    every text without a trained network.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found: list[tuple[str, float]] = []
        for i in range(0, len(texts), 500):
            part = texts.iloc[i : i + 500].tolist()
            found += tagger.predict(part) if tagger else [(UNKNOWN, 0.0)] * len(part)
        return pd.DataFrame(found, columns=["lang", "score"])

    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*columns, predict(F.col(text_col)).alias("__found")).select(
        *columns, F.col("__found.lang").alias("lang_pred"), F.col("__found.score").alias("score")
    )
