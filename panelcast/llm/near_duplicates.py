"""Group near-duplicate documents by edit similarity.

Order MinHash: each of several sketches of a text takes its few smallest runs
of words under one hash, every run labelled by its occurrence, and keeps them
in text order. Two texts share a sketch if few edits lie between them; unlike
plain MinHash, moved passages and repeated runs count as differences. Pairs
that share a sketch are verified by aligning their words within a diagonal
band, so that a changed word counts once and not in every run that holds it.

Large groups never become all pairs. Documents that share a sketch with few
others are compared with each of them; where many share one, they are compared
first with the document that shares most sketches overall, which is the common
original if there is one. Only groups that this leaves in several parts, such
as pages built on one template, are compared in full; see `large_groups`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from panelcast.functions.joins import BROADCAST_MAX_ROWS, small_enough
from panelcast.llm.hashing import MIX, mixed, word_hashes
from panelcast.llm.large_groups import missing_links
from panelcast.llm.workers import arrow_batch, slices
from panelcast.session import stable

RUN_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 20
RUNS_A_SKETCH = 2
SMALL_GROUP = 16
RANKED_AT_ONCE = 200_000
SEEDS = np.random.default_rng(5).integers(1, 2**63, SKETCHES, np.uint64) | np.uint64(1)


def words_of(text: str) -> np.ndarray:
    """Hashes of the words of a text, in text order."""
    return word_hashes(np.frombuffer(text.encode(), np.uint8))[1]


def labelled(hashes: np.ndarray) -> np.ndarray:
    """The same hashes, each repeated one changed by its occurrence, so that all differ."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    fresh = np.append(True, ordered[1:] != ordered[:-1])[: len(hashes)]
    if fresh.all():
        return hashes
    place = np.arange(len(hashes))
    occurrence = np.empty(len(hashes), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return np.where(occurrence > 0, mixed(hashes + occurrence * MIX), hashes)


def labelled_runs(text: str) -> np.ndarray:
    """Hashes of the runs of `RUN_WORDS` words in text order, labelled by occurrence; a shorter text is one run."""
    words = words_of(text)
    count = max(1, len(words) - RUN_WORDS + 1)
    runs = np.full(count, len(words) if len(words) < RUN_WORDS else 0, np.uint64)
    for i in range(min(RUN_WORDS, len(words))):
        runs = runs * MIX + words[i : i + count]
    return labelled(mixed(runs))


def sketch(runs: np.ndarray) -> list[int]:
    """For each seed, a hash of the runs that are smallest under it, in text order."""
    few = min(RUNS_A_SKETCH, len(runs))
    chosen = np.empty((len(SEEDS), few), np.uint64)
    together = max(1, RANKED_AT_ONCE // len(runs))
    for i in range(0, len(SEEDS), together):
        ranked = mixed(runs * SEEDS[i : i + together, None])
        chosen[i : i + together] = runs[np.sort(np.argpartition(ranked, few - 1, axis=1)[:, :few], axis=1)]
    values = np.arange(len(SEEDS), dtype=np.uint64)
    for k in range(few):
        values = mixed(values * MIX + chosen[:, k])
    return values.view(np.int64).tolist()


def aligned_words(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """The most words that two texts share in the same order, at least among words up to `band` places apart.

    One number holds a bit for each place of `a` near the diagonal. A cleared
    bit ends a longer shared sequence than the cleared one before it; each word
    of `b` moves the cleared bits down to its own places by one addition.
    """
    step, shared = max(band, 64), 0
    free, low, high = 0, 0, 0
    for start in range(0, len(b), step):
        block = b[start : start + step].tolist()
        end = max(high, min(len(a), start + len(block) + band))
        free |= ((1 << (end - high)) - 1) << (high - low)
        passed = min(len(a), max(0, start - band)) - low
        shared += passed - (free & ((1 << passed) - 1)).bit_count()
        free, low, high = free >> passed, low + passed, end
        places = dict.fromkeys(block, 0)
        for place, word in enumerate(a[low:high].tolist()):
            if word in places:
                places[word] |= 1 << place
        window = (1 << (high - low)) - 1
        for word in block:
            met = free & places[word]
            if met:
                free = ((free + met) | (free - met)) & window
    return shared + high - low - free.bit_count()


def alike(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether the words that two texts share in the same order are at least a part `least` of all their words.

    Similar texts have few words in only one of them, so their alignment lies
    in a band around the diagonal. A narrow band is tried first: it proves most
    similar pairs, whatever their length.
    """
    needed = ceil((len(a) + len(b)) * least / (1 + least) - 1e-9)
    if min(len(a), len(b)) < needed:
        return False
    if len(np.intersect1d(labelled(a), labelled(b), assume_unique=True)) < needed:
        return False
    widest = (len(a) + len(b) - 2 * needed + abs(len(a) - len(b))) // 2 + 1
    common = min(len(a), len(b))
    differ = np.flatnonzero(a[:common] != b[:common])
    same = int(differ[0]) if len(differ) else common
    a, b, needed = a[same:], b[same:], needed - same
    band = min(widest, 64)
    while needed > 0 and aligned_words(a, b, band) < needed:
        if band == widest:
            return False
        band = min(widest, band * 8)
    return True


def _sketched(rows: DataFrame) -> DataFrame:
    schema = StructType([StructField("row", LongType()), rows.schema["doc_id"], StructField("text_key", BinaryType()), StructField("sketch", ArrayType(LongType()))])

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in slices(batches):
            texts = [t.as_py() or "" for t in batch.column(2)]
            with np.errstate(over="ignore"):
                yield arrow_batch(arrow, batch.column(0), batch.column(1), [hashlib.md5(t.encode()).digest() for t in texts], [sketch(labelled_runs(t)) if t.strip() else [] for t in texts])

    return rows.mapInArrow(sketches, schema)


def candidates(texts: DataFrame, small: int = SMALL_GROUP) -> tuple[DataFrame, DataFrame]:
    """Pairs (`a`, `b`) to verify first among rows of `row` and `sketch`, and the large groups: `value` and `node`.

    There are at most `small` pairs for each sketch of a text.
    """
    entries = texts.select("row", F.explode("sketch").alias("value"))
    sizes = entries.groupBy("value").agg(F.count("*").alias("size")).where("size > 1")
    shared = stable(entries.join(sizes, "value"))
    few = shared.where(F.col("size") <= small).groupBy("value").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    pairs = few.select(F.explode("rows").alias("a"), "rows").select("a", F.explode(F.filter("rows", lambda r: r > F.col("a"))).alias("b"))
    large = shared.where(F.col("size") > small)
    known = shared.join(large.select("row").distinct(), "row", "left_semi").groupBy("row").agg(F.sum("size").alias("known"))
    ranked = large.join(known, "row")
    hubs = ranked.groupBy("value").agg(F.max(F.struct("known", "row")).alias("hub")).select("value", F.col("hub.row").alias("hub"))
    stars = large.join(hubs, "value").where("row <> hub").select(F.least("row", "hub").alias("a"), F.greatest("row", "hub").alias("b"))
    return pairs.union(stars).distinct(), large.select("value", F.col("row").alias("node"))


def _verified(rows: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts align; only texts that occur in a pair are moved."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    if involved.count() <= BROADCAST_MAX_ROWS:
        involved = F.broadcast(involved)
    texts = rows.select("row", "text").join(involved, "row", "left_semi").dropDuplicates(["row"])
    first = pairs.join(texts.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
    both = first.join(texts.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b")
    schema = "a bigint, b bigint"

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, words = None, None
        for batch in batches:
            keep = []
            with np.errstate(over="ignore"):
                for b, text_a, text_b in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                    if b != last:
                        last, words = b, words_of(text_b.as_py())
                    keep.append(alike(words_of(text_a.as_py()), words, least))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(aligned, schema)


def _words(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The hashed words of the rows in `nodes`, as bytes."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            with np.errstate(over="ignore"):
                words = [words_of(t.as_py()).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], ["node", "runs"])

    nodes = F.broadcast(nodes) if small_enough(nodes) else nodes
    texts = rows.select(F.col("row").alias("node"), "text").join(nodes, "node", "left_semi").dropDuplicates(["node"])
    return texts.mapInArrow(hashed, "node bigint, runs binary")


def components(links: DataFrame) -> DataFrame:
    """The smallest `root` that each linked `node` is connected to, from links (`a`, `b`).

    Every node first hangs its larger neighbours on its smallest one, then
    itself and the others on that; the links turn into stars in a number of
    rounds that grows with the logarithm of the graph.
    """
    edges = stable(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        sides = edges.union(edges.select("root", "node")).toDF("node", "beside")
        least = sides.groupBy("node").agg(F.min("beside").alias("least")).select("node", F.least("node", "least").alias("least"))
        outward = sides.where("beside > node").join(least, "node").select(F.col("beside").alias("node"), F.col("least").alias("root")).distinct()
        lowest = outward.groupBy("node").agg(F.min("root").alias("least"))
        inward = outward.join(lowest, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        edges = stable(inward.where("node <> root").distinct())


def connected(links: DataFrame, groups: DataFrame, runs_of: Callable[[DataFrame], DataFrame], least: float, similar: Callable, distinct: Callable = np.unique) -> DataFrame:
    """`components` of the links and of those that they lack within `groups`; see `missing_links`."""
    roots = components(links)
    missing = missing_links(groups, roots, runs_of, least, similar, distinct)
    return roots if missing is None else components(roots.toDF("a", "b").union(missing))


def identified(docs: DataFrame) -> DataFrame:
    """`docs` with a hash of `doc_id` and `text` as `row`.

    Unlike a row's number, it does not depend on how a table is split into
    tasks, which changes when executors are lost. Only repeated rows share it.
    """
    return docs.withColumn("row", F.xxhash64("doc_id", "text"))


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """`row`, `doc_id`, `class_id` and `kept` for each row of `doc_id` and `text`.

    Documents are linked if they share a sketch of runs of five words and the
    words that they share in the same order are `least` of all their words; a
    class is what links connect, exact copies included. `class_id` is its
    smallest `doc_id`, and that document is the one `kept`; of repeated rows,
    one is. Null texts count as empty, and empty texts are copies of each
    other. Other columns are ignored. `row` is the hash that `identified` gives.
    """
    rows = identified(docs.select("doc_id", "text"))
    found = stable(_sketched(rows.select("row", "doc_id", "text")).withColumn("number", F.monotonically_increasing_id()))
    copies = found.groupBy("text_key").agg(F.min(F.struct("doc_id", "row", "number")).alias("first"), F.first("sketch").alias("sketch"))
    texts = stable(copies.select("text_key", "first", F.col("first.row").alias("row"), "sketch"))
    pairs, large = candidates(texts)
    links = _verified(rows, stable(pairs), least)
    roots = connected(links, large, lambda nodes: _words(rows, nodes), least, lambda a, b: alike(a, b, least), labelled)
    roots = roots.withColumnRenamed("node", "row")
    rooted = texts.join(roots, "row", "left").select("text_key", "first", F.coalesce("root", "row").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("class"))
    classes = rooted.join(firsts, "root").select("text_key", "class")
    return found.select("row", "number", "doc_id", "text_key").join(classes, "text_key").select("row", "doc_id", F.col("class.doc_id").alias("class_id"), (F.col("number") == F.col("class.number")).alias("kept"))


def without_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The rows of `docs` that `near_duplicates` keeps, with all their columns.

    Of repeated rows that differ in other columns, any one stays. An empty
    table gives no rows.
    """
    fates = near_duplicates(docs, least).groupBy("row").agg(F.max("kept").alias("stays"), F.count("*").alias("rows"))
    fates = stable(fates.where(~F.col("stays") | (F.col("rows") > 1)).select(F.col("row").alias("copy"), "stays"))
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row"))
    left = rows.join(F.broadcast(fates) if small_enough(fates) else fates, F.col("row") == F.col("copy"), "left_anti")
    repeated = fates.where("stays")
    if not repeated.isEmpty():
        repeated = F.broadcast(repeated) if small_enough(repeated) else repeated
        left = left.union(rows.join(repeated, F.col("row") == F.col("copy"), "left_semi").dropDuplicates(["row"]))
    return left.select("document.*")
