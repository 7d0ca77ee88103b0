"""Remove passages of 50 words or more that an earlier document already has.

1. Every window of 50 words is represented by its smallest run of ten words,
   by hash. Runs that represent windows of two documents are found by one
   grouping of about a twentieth of all words.
2. Around these runs, stretches of words are cut from the documents and brought
   together by run, in the order of their documents.
3. The runs that two documents have are the seeds of an Aho-Corasick automaton,
   one for each bounded part of the stretches, which then pass it. Where a seed
   is met, the windows that hold it are compared with those of earlier documents.

Each stretch passes one automaton, so the work grows with the texts, and a task
holds no more than one part and the different windows of one run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.hashing import run_hashes, word_hashes
from panelcast.llm.workers import slices

WINDOW = 50
SEED = 10
FILTER_BITS = 28  # the filter of recurring runs has two to this power places
SHARD_WORDS = 1_000_000
SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def words_of(text: str | None) -> np.ndarray:
    """A hash of 32 bits for each word, as wide numbers, which hashes of runs need."""
    with np.errstate(over="ignore"):
        return word_hashes(np.frombuffer((text or "").encode(), np.uint8))[1] >> np.uint64(32)


def representatives(words: np.ndarray) -> np.ndarray:
    """For each window, the smallest hash of its runs of `SEED` words."""
    least, width, runs = run_hashes(words, SEED), 1, WINDOW - SEED + 1
    if len(least) < runs:
        return np.zeros(0, np.uint64)
    while 2 * width <= runs:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return np.minimum(least[: len(least) - (runs - width)], least[runs - width :])


def recurring_runs(docs: DataFrame) -> np.ndarray:
    """A filter of fixed size that has every run representing windows of two documents, and few others."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.unique(representatives(words_of(t.as_py()))).view(np.int64) for t in batch.column(1)]
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate([*found, np.zeros(0, np.int64)]))], ["doc_id", "run"])

    kept = docs.select("doc_id", "text").mapInArrow(runs, "doc_id bigint, run bigint")
    several = kept.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    place = F.col("run").bitwiseAND((1 << FILTER_BITS) - 1)
    bits = several.groupBy(F.shiftright(place, 5).alias("part")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(31).cast("int"))).alias("bits")).toArrow()
    whole = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    whole[bits["part"].to_numpy()] = bits["bits"].to_numpy().astype(np.uint32)
    return whole


def may_recur(runs: np.ndarray, recurring: np.ndarray) -> np.ndarray:
    """Whether another document may have windows with these representative runs."""
    place = runs & np.uint64((1 << FILTER_BITS) - 1)
    return (recurring[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & 1 > 0


def cut_stretches(words: np.ndarray, recurring: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows that may recur and have one representative run: that run, the first window and the last."""
    least = representatives(words)
    at = np.flatnonzero(may_recur(least, recurring))
    if not len(at):
        return at.view(np.uint64), at, at
    order, changes = np.arange(len(at)), (np.diff(at) > 1) | (np.diff(least[at]) != 0)
    begun = np.maximum.accumulate(np.where(np.append(True, changes), order, 0))
    cuts = np.flatnonzero((order - begun) % (WINDOW - SEED + 1) == 0)  # a text that repeats itself may have one run throughout
    return least[at[cuts]], at[cuts], at[np.append(cuts[1:], len(at)) - 1]


def stretches(docs: DataFrame, recurring: Broadcast) -> DataFrame:
    """Each stretch's `run`, its document (`doc_id`, `text_id`), where it starts there, and its words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, runs, starts, parts = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
            for row, text in enumerate(batch.column(2)):
                words = words_of(text.as_py())
                run, first, last = cut_stretches(words, recurring.value)
                kept = words.astype(np.uint32)
                rows += [row] * len(run)
                runs.append(run)
                starts.append(first)
                parts += [kept[i : j + WINDOW].tobytes() for i, j in zip(first.tolist(), last.tolist())]
            own = pa.array(rows, pa.int64())
            columns = [pa.array(np.concatenate(runs).view(np.int64)), batch.column(0).take(own), batch.column(1).take(own), pa.array(np.concatenate(starts)), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["run", "doc_id", "text_id", "start", "words"])

    return docs.select("doc_id", "text_id", "text").mapInArrow(cut, "run bigint, doc_id bigint, text_id bigint, start bigint, words binary")


def as_letters(words: np.ndarray) -> str:
    """One letter of 256 for each word, which keeps an automaton's nodes small; other words may share it."""
    return (words >> np.uint32(24)).astype(np.uint8).tobytes().decode("latin-1")


def automaton(words: np.ndarray, starts: np.ndarray):
    """An automaton of the seeds that start at these places of `words`."""
    import ahocorasick

    found, letters = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), as_letters(words)
    for at in starts.tolist():
        found.add_word(letters[at : at + SEED])
    found.make_automaton()
    return found


def windows_with_seeds(words: np.ndarray, ends: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Where windows start that hold one of the seeds; `ends` are those of the stretches that make up `words`."""
    if not len(seeds):
        return seeds
    met = np.fromiter((end for end, _ in automaton(words, seeds).iter(as_letters(words))), np.int64) - SEED + 1
    stretch = np.searchsorted(ends, met, "right")
    first = np.maximum(met + SEED - WINDOW, np.append(0, ends)[stretch])
    last = np.minimum(met, ends[stretch] - WINDOW)
    inside = (met + SEED <= ends[stretch]) & (first <= last)
    edges = np.bincount(first[inside], minlength=len(words) + 1) - np.bincount(last[inside] + 1, minlength=len(words) + 1)
    return np.flatnonzero(np.cumsum(edges))


class Earlier:
    """Follows stretches in the order of run and document, and tells which of their words an earlier document has."""

    def __init__(self) -> None:
        self.run, self.windows, self.owners = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def covered(self, runs: np.ndarray, docs: np.ndarray, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each run of repeated windows: its stretch, and from where to where it covers words there."""
        words = np.frombuffer(b"".join(parts), np.uint32)
        ends = np.cumsum([len(p) // 4 for p in parts])
        begins = np.append(0, ends[:-1])
        # The first stretch of each run has its seed. A run that only one document has is passed over, unless it may go on.
        first = np.flatnonzero(np.append(True, np.diff(runs) != 0))
        several = docs[first] < docs[np.append(first[1:], len(runs)) - 1]
        several[-1] = True
        several[0] |= runs[0] == self.run
        at = windows_with_seeds(words, ends, np.array([begins[i] + place_of(runs[i], words[begins[i] : ends[i]]) for i in first[several]], np.int64))
        stretch = np.searchsorted(ends, at, "right")
        windows = run_hashes(words.astype(np.uint64), WINDOW)[at]
        if runs[0] != self.run:
            self.windows, self.owners = self.windows[:0], self.owners[:0]
        # The documents of a run come in order, so a window's first place is in its first document.
        owners = np.append(self.owners, docs[stretch])
        distinct, place, same = np.unique(np.append(self.windows, windows), return_index=True, return_inverse=True)
        repeated = owners[place][same[len(self.windows) :]] < docs[stretch]
        last = np.append(np.full(len(self.windows), runs[0] == runs[-1]), runs[stretch] == runs[-1])[place]
        self.run, self.windows, self.owners = runs[-1], distinct[last], owners[place][last]
        at, stretch = at[repeated], stretch[repeated]
        apart = (np.diff(at) > 1) | (np.diff(stretch) > 0)
        low, high = np.append(True, apart)[: len(at)], np.append(apart, True)[: len(at)]
        return stretch[low], at[low] - begins[stretch[low]], at[high] - begins[stretch[high]] + WINDOW


def place_of(run: np.int64, words: np.ndarray) -> int:
    """Where the run with this hash stands first."""
    return int(np.argmax(run_hashes(words.astype(np.uint64), SEED).view(np.int64) == run))


def repeated_words(found: DataFrame, shard_words: int) -> DataFrame:
    """Of stretches: `covered`, starts and ends of words that an earlier document has, for each document with any."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier, rows = Earlier(), max(1, shard_words // (2 * WINDOW))
        for whole in batches:
            for batch in (whole.slice(i, rows) for i in range(0, whole.num_rows, rows)):
                stretch, low, high = earlier.covered(batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(4).to_pylist())
                start = batch.column(3).to_numpy()[stretch]
                own = pa.array(stretch)
                yield pa.RecordBatch.from_arrays([batch.column(1).take(own), batch.column(2).take(own), pa.array(start + low), pa.array(start + high)], ["doc_id", "text_id", "low", "high"])

    together = found.repartition("run").sortWithinPartitions("run", "doc_id")
    each = together.mapInArrow(compared, "doc_id bigint, text_id bigint, low bigint, high bigint")
    return each.groupBy("doc_id", "text_id").agg(F.flatten(F.collect_list(F.array("low", "high"))).alias("covered"))


def without_repeated_passages(docs: DataFrame, *, shard_words: int = SHARD_WORDS) -> DataFrame:
    """`doc_id`, `n_words`, `n_removed` and the kept `text` of each row of `doc_id` (a whole number) and `text`.

    Removed is each word in a run of 50 words that also stands in a document
    with a smaller `doc_id`, judged on the texts as they are. Kept words are
    joined by one space. Null texts count as empty. Rows with equal ids don't
    affect each other; a row without an id is neither changed nor compared.
    Other columns are ignored, an empty table gives no rows. One automaton
    serves stretches of at most `shard_words` words.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_id"), "text")
    known = docs.where("doc_id is not null")
    recurring = docs.sparkSession.sparkContext.broadcast(recurring_runs(known))
    covered = repeated_words(stretches(known, recurring), shard_words)
    # Rows with the same id and text lose the same words.
    rows = docs.join(covered, ["doc_id", "text_id"], "left").select("doc_id", "text", F.coalesce("covered", F.array().cast("array<bigint>")).alias("covered"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n, removed, texts = [], [], []
            for text, covered in zip(batch.column(1), batch.column(2).to_pylist()):
                words = [w for w in (text.as_py() or "").encode().translate(SPACES).split(b" ") if w]
                keep = np.ones(len(words), bool)
                for start, end in zip(covered[::2], covered[1::2]):
                    keep[start:end] = False
                n.append(len(words))
                removed.append(int(len(words) - keep.sum()))
                texts.append(b" ".join(compress(words, keep.tolist())).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return rows.mapInArrow(kept, "doc_id bigint, n_words bigint, n_removed bigint, text string")
