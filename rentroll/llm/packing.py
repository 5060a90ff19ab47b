"""Packing documents into training sequences by bin completion.

Documents are tokenised, closed with an end id and cut only where they exceed a sequence. How pieces
combine depends on their lengths alone, and there are at most as many lengths as a sequence has
tokens. The search therefore runs on a histogram of lengths whatever the size of the corpus.

A best-fit packing is the first incumbent. While it takes more sequences than the lengths' sum demands, bin completion
looks for a better one: take the longest open piece, complete its sequence as full as can be, and use that filling as often as
the counts allow. If a gap is left, other undominated fillings around the longest piece are tried too, as often as the
counts allow and then less often, as long as the space that a branch has wasted leaves room for an improvement. A
filling is one step however often it is used, so packings of any size are searched in the same way. Pieces then
find their places by their rank within their length.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentroll.sources.sink import small_batches

CAPACITY = 4096
END_ID = 1
# Of words and of texts, what one Python process holds at a time. Spark may spread its tasks over many of them.
# The words lie in two dicts; with one more word, a dict would take twice the room.
WORDS_KEPT = 2 * (2**20 // 3)
TEXTS_HELD = 500
# Where the fullest completions leave a gap: how long the search goes on.
STEPS = 300_000


class WordEncoder:
    """A tokenizer that remembers the ids of words.

    It holds for tokenizers that never merge across white space. Up to ``WORDS_KEPT`` words are
    remembered per process: when ``known`` has half of them, it becomes ``older``, whose words come back as they are met.

    Where the tokenizer is seen to cut ASCII words into runs of letters, single digits and runs of signs, its model gets these
    parts directly. Normalising and cutting whole texts takes far longer than the model itself.
    """

    _loaded: dict[str, "WordEncoder"] = {}
    _mark = "\x01"
    _parts = re.compile("[a-z]+|[0-9]|[^a-z0-9]+")
    # An apostrophe may begin a part of its own, and control characters may be dropped.
    _plain = re.compile(rb"[!-&(-@\[-~]+")
    _sample = "abcdefghijklmnopqrstuvwxyz0123456789!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~a-b1.c"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        mark = self.tokenizer.encode(self._mark, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None
        self.folds = self._ids("QUIET Word").tolist() == self._ids("quiet word").tolist()
        self.model = self.tokenizer.model
        self.cuts = self._cuts_into_parts()

    @classmethod
    def load(cls, path: str) -> "WordEncoder":
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _cuts_into_parts(self) -> bool:
        normalizer, cutter, sample = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, self._sample
        added = self.tokenizer.get_added_tokens_decoder().values()
        if cutter is None or any("<|" not in token.content for token in added):
            return False
        if normalizer and normalizer.normalize_str(sample) != sample:
            return False
        parts = self._parts.findall(sample)
        return [part for part, _ in cutter.pre_tokenize_str(sample)] == parts and self._of_parts(sample) == self._ids(sample).tobytes()

    def _of_parts(self, word: str) -> bytes:
        ids = [token.id for part in self._parts.findall(word) for token in self.model.tokenize(part)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: list[bytes]) -> None:
        if self.cuts:
            plain = [w for w in words if self._plain.fullmatch(w) and b"<|" not in w]
            self.known.update((w, self._of_parts(w.decode())) for w in plain)
            words = list(set(words).difference(plain))
        mark = self._mark.encode()
        together = [w for w in words if mark not in w] if self.mark is not None else []
        for i in range(0, len(together), 500):
            part = together[i : i + 500]
            ids = self._ids(f" {self._mark} ".join([w.decode("utf-8", "replace") for w in part]))
            raw, marks = ids.tobytes(), (4 * np.flatnonzero(ids == self.mark)).tolist()
            for word, start, end in zip(part, [0, *[at + 4 for at in marks]], [*marks, len(raw)]):
                self.known[word] = raw[start:end]
        for word in set(words).difference(together):
            self.known[word] = self._ids(word.decode("utf-8", "replace")).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        raw = text.encode("utf-8", "replace")
        words = (raw.lower() if self.folds and b"<|" not in raw else raw).split()
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > WORDS_KEPT // 2:
                self.older, self.known = self.known, {}
                new = set(words)
            unmet = new.difference(self.older)
            self.known.update((word, self.older[word]) for word in new - unmet)
            self._learn(list(unmet))
        return b"".join(map(self.known.__getitem__, words))


def _pieces(path: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, part = WordEncoder.load(path), Counter(), TaskContext.get().partitionId()
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_HELD):
                held, rows = batch.slice(first, TEXTS_HELD), []
                for doc, text in enumerate(held["text"]):
                    ids = encoder.encode(text.as_py()) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        length = len(own) // 4
                        rows.append((doc, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                        seen[length] += 1
                docs, pieces, *longs, parts, nths = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [held["id"].take(pa.array(docs)), pa.array(pieces.astype(np.int32)), *map(pa.array, longs),
                     pa.array(parts.astype(np.int32)), pa.array(nths)],
                    ["id", "piece", "start", "length", "ids_crc32", "part", "nth"],
                )

    return cut


Packing = list[tuple[list[int], int]]


def complete(counts: np.ndarray, room: int, largest: int) -> list[int]:
    """The lengths, longest first, that best fill ``room`` from what ``counts`` still has.

    A single length that fills the room exactly dominates every other filling; exact pairs come
    next. Otherwise partial fillings branch into ever smaller lengths. Of those with the same sum
    the first dominates, so there is at most one for each sum, and no better filling is missed.
    """
    top = min(room, largest)
    free = counts[: top + 1] > 0
    if room and top == room and free[room]:
        return [room]
    lengths = np.flatnonzero(free)[::-1]
    rest = room - lengths
    twice = (rest != lengths) | (counts[lengths] > 1)
    pairs = lengths[(rest <= lengths) & free[np.minimum(rest, top)] & twice]
    if len(pairs):
        return [int(pairs[0]), int(room - pairs[0])]
    # Bit s of an entry says whether the lengths so far have a filling of sum s.
    sums, within, tried = [1], (1 << room + 1) - 1, lengths.tolist()
    for length, left in zip(tried, np.minimum(counts[lengths], room // lengths).tolist()):
        reached, times = sums[-1], 1
        while left:
            times = min(times, left)
            reached |= reached << times * length & within
            left -= times
            times *= 2
        sums.append(reached)
        if reached >> room:
            break
    best: list[int] = []
    total = sums[-1].bit_length() - 1
    for length, earlier in zip(reversed(tried[: len(sums) - 1]), reversed(sums[:-1])):
        while not earlier >> total & 1:
            best.append(length)
            total -= length
    return best[::-1]


def fillings(counts: np.ndarray, capacity: int) -> Packing:
    """Fillings ``(lengths, times)`` that use up a histogram of lengths."""
    counts = counts.copy()
    out = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            found = [length, *complete(counts, capacity - length, length)]
            counts[length] += 1
            times = min(int(counts[k]) // n for k, n in Counter(found).items())
            for k, n in Counter(found).items():
                counts[k] -= n * times
            out.append((found, times))
    return out


def best_fit(counts: np.ndarray, capacity: int) -> Packing:
    """A packing that puts each piece, longest first, into the fullest sequence with room for it."""
    open_: list[dict[tuple[int, ...], int]] = [{} for _ in range(capacity + 1)]
    some = np.zeros(capacity + 1, bool)  # rooms that some sequence has
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            fits = np.flatnonzero(some[length:])
            room = length + int(fits[0]) if len(fits) else capacity
            own, there = open_[room].popitem() if len(fits) else ((), left)
            times = min(left, there)
            if times < there:
                open_[room][own] = there - times
            some[room] = bool(open_[room])
            rest = open_[room - length]
            rest[(*own, length)] = rest.get((*own, length), 0) + times
            some[room - length] = True
            left -= times
    return [(list(own), times) for rooms in open_ for own, times in rooms.items()]


def undominated(counts: np.ndarray, capacity: int, longest: int, steps: Iterator[int]) -> Iterator[list[int]]:
    """Fillings around one piece of the length ``longest``, those with the longest pieces first, until ``steps`` runs out.

    One that has room for another open piece, or for a longer one in place of its own, is dominated and left out.
    ``counts`` may change between two fillings if it is restored before the next one.
    """
    lengths = np.flatnonzero(counts[: longest + 1])[::-1].astype(np.int32)
    stack: list[tuple[int, int, tuple[int, ...]]] = [(0, capacity - longest, (longest,))]
    while stack and next(steps, None) is not None:
        at, left, own = stack.pop()
        at = max(at, len(lengths) - int(np.searchsorted(lengths[::-1], left, "right")))
        while at < len(lengths) and own.count(lengths[at]) >= counts[lengths[at]]:
            at += 1
        if at < len(lengths):
            length = int(lengths[at])
            stack += [(at + 1, left, own), (at, left - length, (*own, length))]
            continue
        used = np.bincount(own, minlength=longest + 1)
        spare = lengths[counts[lengths] > used[lengths]]
        if not any(((spare > mine) & (spare <= mine + left)).any() for mine in {0, *own}):
            yield list(own)


def pack_lengths(counts: np.ndarray, capacity: int, steps: int = STEPS) -> Packing:
    """The packing with the fewest sequences found, as ``(lengths, times)`` for each kind of filling."""
    total = int(counts @ np.arange(len(counts)))
    # No two pieces longer than half a sequence share one.
    least = max(-(-total // capacity), int(counts[capacity // 2 + 1 :].sum()))
    incumbent = best_fit(counts, capacity)
    if _sequences(incumbent) > least:
        incumbent = min(incumbent, fillings(counts, capacity), key=_sequences)
    left, open_ = iter(range(steps)), counts.copy()

    def choices() -> Iterator[tuple[list[int], int]]:
        """Fillings around the longest open piece, each as often as the counts allow, then less often."""
        for own in undominated(open_, capacity, int(np.flatnonzero(open_)[-1]), left):
            for times in range(min(int(open_[k]) // n for k, n in Counter(own).items()), 0, -1):
                yield own, times
                if next(left, None) is None:
                    return

    def take(own: list[int], times: int) -> int:
        """Use a filling, or give it back if ``times`` is negative; returns the space it wastes."""
        np.subtract.at(open_, own, times)
        return times * (capacity - sum(own))

    done: Packing = []
    wasted, levels = 0, [choices()] if total else []
    while levels and _sequences(incumbent) > least:
        found = next(levels[-1], None)
        if found is None:
            levels.pop()
            if done:
                own, times = done.pop()
                wasted += take(own, -times)
            continue
        wasted += take(*found)
        # With one sequence fewer than the incumbent, this much space stays empty in all.
        if wasted > (_sequences(incumbent) - 1) * capacity - total:
            wasted += take(found[0], -found[1])
        elif open_.any():
            done.append(found)
            levels.append(choices())
        else:
            incumbent = [*done, found]
            wasted += take(found[0], -found[1])
    return incumbent


def _sequences(packing: Packing) -> int:
    return sum(times for _, times in packing)


def _places(found: Packing) -> pd.DataFrame:
    """For each length and run of ranks: the first sequence and the offset in it."""
    rows, used, sequence = [], Counter(), 0
    for lengths, times in found:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per piece: ``id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``start`` counts the ids of the document before the piece; ``sequence_id`` and ``offset`` say where it
    lies. A null or empty text is the end id alone. Rows that repeat an id are packed one by one; an
    empty table gives an empty result; other columns are ignored. ``tokenizer_file`` has to be readable
    under the same path on every machine.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = dict(texts.dtypes)["id"]
    with small_batches(docs.sparkSession):
        pieces = texts.mapInArrow(
            _pieces(tokenizer_file, capacity, end_id),
            f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long",
        ).checkpoint()
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    places = _places(pack_lengths(histogram, capacity))
    keys = (places["length"].to_numpy(np.int64) << 45) + places["rank"].to_numpy(np.int64)
    starts, offsets = places["sequence"].to_numpy(np.int64), places["offset"].to_numpy(np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy(np.int64) << 45) + rank.to_numpy(np.int64)
        at = np.searchsorted(keys, key, "right") - 1
        return pd.DataFrame({"sequence_id": starts[at] + key - keys[at], "offset": offsets[at]})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return ranked.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "place.*")
