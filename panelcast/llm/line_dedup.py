"""Remove lines that repeat an earlier line of the corpus, word for word or nearly so.

An exact set-similarity join over lines. A line's tokens are its runs of five
words, or all words of a shorter line. In order of rarity, two sets of
similarity T must share a token among the first (1 - T) of each, so only these
prefixes are joined, and the common phrases at the end rarely bring lines
together. Length and position in the prefix rule out most pairs that meet; the
rest is verified on all tokens. Where many lines share a prefix token, they meet their common original first, and each
other if that leaves them in several parts; see `large_groups`.

Every line is hashed where it lies, with array operations over the bytes of
many lines at once. Only prefixes that two different lines share go further.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.joins import small_enough
from panelcast.llm.hashing import MIX, mixed, word_hashes
from panelcast.llm.near_duplicates import connected, identified
from panelcast.session import stable

RUN_WORDS = 5
SIMILARITY = 0.8
SMALL_GROUP = 16
CHUNK = 400_000
# Tokens that each task reports as frequent at most, and how many of all are put last in the order.
TASK_FREQUENT = 4_096
FREQUENT = 50_000
TOKEN_BITS = 42
# Documents with repeated lines whose line numbers may be sent to every executor.
BROADCAST_TEXTS = 200_000


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """Lines of about `CHUNK` characters at a time: the document and number of each line, and all of them as bytes."""
    documents, numbers, texts, held = [], [], [], 0
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text, begin, number = text.as_py() or "", 0, 0
            while begin <= len(text):
                end = text.find("\n", begin + CHUNK)
                part = text[begin:] if end < 0 else text[begin:end]
                begin = len(text) + 1 if end < 0 else end + 1
                lines = part.count("\n") + 1
                documents.append(np.full(lines, row, np.int64))
                numbers.append(np.arange(number, number + lines))
                texts.append(part)
                number += lines
                held += len(part)
                if held >= CHUNK:
                    yield np.concatenate(documents), np.concatenate(numbers), "\n".join(texts).encode()
                    documents, numbers, texts, held = [], [], [], 0
    if texts:
        yield np.concatenate(documents), np.concatenate(numbers), "\n".join(texts).encode()


def line_tokens(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The runs of five words within lines: the place of each one's line, ascending, and its hash.

    A line of fewer words is one run.
    """
    letters = np.frombuffer(data, np.uint8)
    starts, words = word_hashes(letters)
    ends = np.searchsorted(starts, np.append(np.flatnonzero(letters == 10), len(letters)))
    lengths = np.diff(ends, prepend=0)
    line = np.repeat(np.arange(len(ends)), lengths)
    count = max(0, len(words) - RUN_WORDS + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(RUN_WORDS):
        runs = runs * MIX + words[i : i + count]
    runs = mixed(runs)
    whole = line[:count] == line[RUN_WORDS - 1 :]
    line, runs = line[:count][whole], runs[whole]
    short = np.flatnonzero((lengths > 0) & (lengths < RUN_WORDS))
    lengths, first = lengths[short], (ends - lengths)[short]
    alone = lengths.astype(np.uint64)
    for i in range(RUN_WORDS - 1):
        longer = lengths > i
        alone[longer] = alone[longer] * MIX + words[first[longer] + i]
    place = np.searchsorted(line, short)
    return np.insert(line, place, short), np.insert(runs, place, mixed(alone))


def line_keys(line: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lines that have tokens, and a hash of each one's tokens; equal lines have equal hashes."""
    first = np.flatnonzero(np.append(True, line[1:] != line[:-1])) if len(line) else np.empty(0, np.int64)
    return line[first], (np.add.reduceat(mixed(runs ^ MIX), first) if len(first) else runs).view(np.int64)


class TokenSet:
    """A few tokens, looked up for many at once: by their last bits first, and then exactly."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = np.sort(tokens)
        self.possible = np.zeros(1 << 20, bool)
        self.possible[self.tokens & np.uint64(0xFFFFF)] = True

    def among(self, tokens: np.ndarray) -> np.ndarray:
        found = self.possible[tokens & np.uint64(0xFFFFF)]
        at = np.flatnonzero(found)
        if len(at):
            place = np.minimum(np.searchsorted(self.tokens, tokens[at]), len(self.tokens) - 1)
            found[at] = self.tokens[place] == tokens[at]
        return found


def ordered_tokens(line: np.ndarray, runs: np.ndarray, frequent: TokenSet) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each line's distinct tokens with the frequent ones last: line, token, position and the line's number of tokens."""
    tokens = runs >> np.uint64(64 - TOKEN_BITS)
    late = frequent.among(tokens).astype(np.uint64)
    order = np.sort((line.astype(np.uint64) << np.uint64(TOKEN_BITS + 1)) | (late << np.uint64(TOKEN_BITS)) | tokens)
    order = order[np.append(True, order[1:] != order[:-1])] if len(order) else order
    line = (order >> np.uint64(TOKEN_BITS + 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, line[1:] != line[:-1])) if len(line) else np.empty(0, np.int64)
    sizes = np.diff(first, append=len(line))
    position = np.arange(len(line)) - np.repeat(first, sizes)
    return line, (order & np.uint64((1 << TOKEN_BITS) - 1)).astype(np.int64), position, np.repeat(sizes, sizes)


def _mapped(rows: DataFrame, schema: str, columns) -> DataFrame:
    """Apply `columns(documents, numbers, line, runs)`, which returns arrays in the order of `schema`, to all lines."""
    names = [part.split()[0] for part in schema.split(", ")]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for documents, numbers, data in chunks(batches):
                line, runs = line_tokens(data)
                if len(line):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns(documents, numbers, line, runs)], names)

    return rows.select("row", "text").mapInArrow(mapped, schema)


def frequent_tokens(rows: DataFrame) -> TokenSet:
    """The most frequent tokens of the corpus, from a bounded summary of each task's lines.

    A summary that grows too long loses its rarest tokens, and the others as
    many occurrences as the last one lost had.
    """

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        with np.errstate(over="ignore"):
            for _, _, data in chunks(batches):
                new, n = np.unique(line_tokens(data)[1] >> np.uint64(64 - TOKEN_BITS), return_counts=True)
                tokens, place = np.unique(np.concatenate([tokens, new[n > 1]]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, n[n > 1]]), len(tokens)).astype(np.int64)
                if len(tokens) > TASK_FREQUENT:
                    counts = counts - np.partition(counts, -TASK_FREQUENT - 1)[-TASK_FREQUENT - 1]
                    tokens, counts = tokens[counts > 0], counts[counts > 0]
        yield pa.RecordBatch.from_arrays([pa.array(tokens.astype(np.int64)), pa.array(counts)], ["token", "n"])

    found = rows.select("row", "text").mapInArrow(summarised, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    top = found.where(F.col("n") > SMALL_GROUP).orderBy(F.desc("n"), "token").limit(FREQUENT).select("token").toArrow()
    return TokenSet(top["token"].to_numpy().astype(np.uint64))


def _may_match(a: Column, b: Column, least: float) -> Column:
    """Length and position filter: whether two lines that meet in a token can share enough of them."""
    together = F.least(a["position"], b["position"]) + F.least(a["size"] - a["position"], b["size"] - b["position"])
    return together * (1 + least) >= (a["size"] + b["size"]) * least - 1e-6


def candidates(rows: DataFrame, least: float, small: int = SMALL_GROUP) -> tuple[DataFrame, DataFrame]:
    """Pairs (`a`, `b`) of different lines to verify first, by their keys, and the large groups: `value` and `node`.

    The lines of a pair share a prefix token and pass the filters. Where a
    token is in few lines, each of them meets the others; where it is in many,
    a large group, they meet the one with most copies, the common original of
    edited lines.
    """
    frequent = frequent_tokens(rows)

    def prefixes(documents, numbers, line, runs):
        lines, keys = line_keys(line, runs)
        line, token, position, size = ordered_tokens(line, runs, frequent)
        chosen = position <= size - np.ceil(least * size - 1e-9)
        return token[chosen], keys[np.searchsorted(lines, line[chosen])], position[chosen].astype(np.int32), size[chosen].astype(np.int32)

    entries = _mapped(rows, "token bigint, line bigint, position int, size int", prefixes)
    ends = entries.groupBy("token").agg(F.min("line").alias("low"), F.max("line").alias("high"))
    several = stable(ends.where("low <> high").select("token"))
    met = entries.join(F.broadcast(several) if small_enough(several) else several, "token", "left_semi")
    lines = stable(met.groupBy("token", "line", "position", "size").agg(F.count("*").alias("copies")))
    spot = F.struct("line", "position", "size").alias("spot")
    counts = lines.groupBy("token").agg(F.count("*").alias("lines"), F.max(F.struct("copies", "line", "position", "size")).alias("hub"))
    counted = lines.join(counts, "token")
    few = counted.where(F.col("lines") <= small).groupBy("token").agg(F.collect_list(spot).alias("spots"))
    each = few.select(F.explode("spots").alias("x"), "spots").select("x", F.explode("spots").alias("y")).where("x.line < y.line")
    stars = counted.where(F.col("lines") > small).select(spot.alias("x"), F.col("hub").alias("y")).where("x.line <> y.line")
    found = each.select("x", F.struct("y.line", "y.position", "y.size").alias("y")).union(stars.select("x", F.struct("y.line", "y.position", "y.size").alias("y")))
    pairs = found.where(_may_match(F.col("x"), F.col("y"), least)).select(F.least("x.line", "y.line").alias("a"), F.greatest("x.line", "y.line").alias("b")).distinct()
    return pairs, stable(counted.where(F.col("lines") > small).select(F.col("token").alias("value"), F.col("line").alias("node")))


def _tokens(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """All tokens of the given lines, as bytes."""

    def bodies(documents, numbers, line, runs):
        lines, keys = line_keys(line, runs)
        ends = np.append(np.searchsorted(line, lines), len(line))
        tokens = runs.tobytes()
        return keys, [tokens[8 * i : 8 * j] for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]

    lines = stable(lines.distinct())
    lines = F.broadcast(lines) if small_enough(lines) else lines
    return _mapped(rows, "line bigint, tokens binary", bodies).join(lines, "line", "left_semi").dropDuplicates(["line"])


def _similar(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    a, b = set(a.tolist()), set(b.tolist())
    return len(a & b) >= ceil(least * len(a | b) - 1e-9)


def _verified(tokens: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The pairs whose whole token sets are similar enough."""
    both = pairs.join(tokens.toDF("a", "tokens_a"), "a").join(tokens.toDF("b", "tokens_b"), "b")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similar(*(np.frombuffer(side.as_py(), np.uint64) for side in sides), least) for sides in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "tokens_a", "tokens_b").mapInArrow(similar, "a bigint, b bigint")


def repeated_lines(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """For each `row` with repeated lines, their `number` and the `first_doc_id` and `first_number` of what they repeat.

    Lines are linked if their sets of five-word runs have a Jaccard similarity
    of `least`; what links connect is a class, and all but its first line, in
    order of `doc_id`, row and line number, are repeated. Lines under five
    words repeat only lines of the same words; those without a word, nothing.
    `row` is the hash that `identified` gives; repeated rows count as one.
    """
    rows = identified(docs.select("doc_id", "text"))
    pairs, large = candidates(rows, least)
    pairs = stable(pairs)
    tokens = stable(_tokens(rows, pairs.select(F.explode(F.array("a", "b")).alias("line")).union(large.select("node"))))
    links = _verified(tokens, pairs, least)
    roots = connected(links, large, lambda nodes: tokens.toDF("node", "runs").join(nodes, "node", "left_semi"), least, lambda a, b: _similar(a, b, least))

    def places(documents, numbers, line, runs):
        lines, keys = line_keys(line, runs)
        return keys, documents[lines], numbers[lines].astype(np.int32)

    found = _mapped(rows, "line bigint, row bigint, number int", places)
    classed = found.join(roots.withColumnRenamed("node", "line"), "line", "left").select(F.coalesce("root", "line").alias("class"), "row", "number")
    counts = classed.groupBy("class").agg(F.count("*").alias("lines"))
    classed = stable(classed.join(counts.where("lines > 1").select("class"), "class").distinct())
    ids = rows.select("row", "doc_id").join(classed.select("row").distinct(), "row", "left_semi").distinct()
    placed = classed.join(ids, "row")
    firsts = placed.groupBy("class").agg(F.min(F.struct("doc_id", "row", "number")).alias("first"))
    later = placed.join(firsts, "class").where((F.col("row") != F.col("first.row")) | (F.col("number") != F.col("first.number")))
    link = F.struct("number", F.col("first.doc_id").alias("first_doc_id"), F.col("first.number").alias("first_number"))
    return later.groupBy("row").agg(F.sort_array(F.collect_list(link)).alias("repeated"))


def _told_apart(rows: DataFrame) -> DataFrame:
    """`rows` with `again`: true for all but one of those with the same `row`.

    Only repeated rows are stored to number them.
    """
    several = stable(rows.groupBy("row").agg(F.count("*").alias("rows")).where("rows > 1").select("row"))
    if several.isEmpty():
        return rows.withColumn("again", F.lit(False))
    several = F.broadcast(several) if small_enough(several) else several
    alone = rows.join(several, "row", "left_anti").withColumn("again", F.lit(False))
    held = stable(rows.join(several, "row", "left_semi").withColumn("number", F.monotonically_increasing_id()))
    firsts = held.groupBy("row").agg(F.min("number").alias("first"))
    firsts = F.broadcast(firsts) if small_enough(firsts) else firsts
    return alone.unionByName(held.join(firsts, "row").select(*rows.columns, (F.col("number") > F.col("first")).alias("again")))


def without_repeated_lines(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Every row of `docs` as `document`, its `text` without repeated lines, and those lines' links as `repeated`.

    See `repeated_lines`. A null text stays null, and a text of repeated lines
    alone becomes empty. Of rows that repeat both `doc_id` and `text`, all but
    one lose every line with a word. An empty table gives no rows.
    """
    repeated = stable(repeated_lines(docs, least))
    rows = _told_apart(docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row")))
    marked = rows.join(F.broadcast(repeated) if small_enough(repeated, BROADCAST_TEXTS) else repeated, "row", "left")
    lines = F.split("document.text", "\n")
    found = F.coalesce("repeated", F.array())
    numbers = F.transform(found, lambda x: x["number"])
    worded = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(r"\S"), i)), lambda i: i.isNotNull())
    own = F.transform(F.array_except(worded, numbers), lambda i: F.struct(i.alias("number"), F.col("document.doc_id").alias("first_doc_id"), i.alias("first_number")))
    marked = marked.select("document", F.when(F.col("again") & F.col("document.text").isNotNull(), F.array_sort(F.concat(found, own))).otherwise(found).alias("repeated"))
    numbers = F.transform("repeated", lambda x: x["number"])
    left = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains(numbers, i)), "\n")
    return marked.select("document", F.when(F.size("repeated") == 0, F.col("document.text")).otherwise(left).alias("text"), "repeated")
