"""Align the tokens of two tokenizers over a corpus and count which ids stand for the same text.

The byte offsets at which tokens of both end cut a text into groups. Where one
token of each tokenizer makes up a group, and the second id is the one known
in advance for the bytes of the first, the pair is counted in a vector with a
place for each id of the first vocabulary. Only the remaining pairs are
shuffled. The corpus-wide counts then return to the documents: frequent pairs
travel to the tasks in a table of bounded size, rare ones are joined.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from panelcast.llm.bpe import byte_letters
from panelcast.llm.token_files import byte_pair_encoder
from panelcast.llm.workers import arrow_batch, file_bytes, per_worker, slices
from panelcast.session import work_dir

SPACE_MARK = "\u2581"
BROADCAST_PAIRS = 1_000_000
NOTHING = np.zeros(0, np.int64)
SECOND_BITS = 24  # of a pair's number; the first id stands above them


class Aligner:
    """Both tokenizers, the bytes of their tokens, and for each id of the first the id with the same bytes in the second."""

    def __init__(self, first: bytes, second: bytes):
        from sentencepiece import SentencePieceProcessor

        self.vocabulary = first
        self.first, self.second = byte_pair_encoder(first), SentencePieceProcessor(model_proto=second)
        letters = byte_letters()
        named = {i: bytes(letters[c] for c in token) if set(token) <= letters.keys() else token.encode() for token, i in json.loads(first)["model"]["vocab"].items()}
        self.bytes_a = [named.get(i, b"") for i in range(max(named) + 1)]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in side]) for side in (self.bytes_a, self.bytes_b))
        # A byte has a token of its own besides the letter's; the letter's is the one in use.
        same = {b: i for i, b in sorted(enumerate(self.bytes_b), key=lambda x: not self.second.is_byte(x[0]))}
        self.identity = np.array([same.get(b, -1) for b in self.bytes_a], np.int64)
        # Ids as text, each with what follows it within its group and at the group's end.
        self.written = [f"{i}{mark}" for side, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for i in range(len(side)) for mark in marks]

    def encode_first(self, text: str) -> np.ndarray:
        try:
            return self.first.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:  # runs of millions of spaces exceed the stack of its pattern matcher
            from tokenizers import Tokenizer

            slower = Tokenizer.from_str(self.vocabulary.decode())
            slower.encode_special_tokens = True
            return np.array(slower.encode(text, add_special_tokens=False).ids, np.int64)

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray, np.ndarray] | None:
        """Tokens of both kinds, groups, the groups as text, exact ids, and numbers of other linked pairs; None if bytes differ."""
        raw = (" " + text).encode()
        found = self.second.encode(text)
        if not text or b"".join([self.bytes_b[i] for i in found]) != raw:
            return None
        a, b = self.encode_first(" " + text), np.array(found, np.int64)
        ends_a, ends_b = self.sizes_a[a].cumsum(), self.sizes_b[b].cumsum()
        if ends_a[-1] != len(raw):
            return None
        # Between two neighbouring ends lies what one pair of tokens shares, and no pair shares two such parts.
        marks = np.zeros(len(raw) + 1, np.uint8)
        marks[ends_a] = 1
        marks[ends_b] += 2
        marks = marks[marks > 0]
        both, is_a, is_b = marks == 3, marks & 1, marks >> 1
        at_a, at_b = is_a.cumsum(dtype=np.int64) - is_a, is_b.cumsum(dtype=np.int64) - is_b
        alone = both & np.append(True, both[:-1])
        linked_a, linked_b = a[at_a], b[at_b]
        exact = alone & (self.identity[linked_a] == linked_b)
        others = (linked_a[~exact] << SECOND_BITS) + linked_b[~exact]
        return len(a), len(b), int(both.sum()), self.groups(a, b, at_a[both], at_b[both]), linked_a[exact], others

    def groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """Both kinds of ids, group by group; `last_a` and `last_b` are the places of each group's last tokens."""
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[last_a] = ends_b[last_b] = 1
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, last_b + 1)[ends_a.cumsum() - ends_a]] = 2 * a + ends_a
        order[np.arange(len(b)) + (last_a + 1)[ends_b.cumsum() - ends_b]] = 2 * (len(self.bytes_a) + b) + ends_b
        return "".join([self.written[i] for i in order.tolist()])[:-1]


def _aligner(first: bytes, second: bytes) -> Aligner:
    return per_worker(f"aligner-{zlib.crc32(first)}-{zlib.crc32(second)}", lambda: Aligner(first, second))


def align_documents(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """Each document's alignment, and rows without a document that hold a task's counts of exact pairs.

    `pairs` are numbers of linked id pairs that are not exact, `exact` first
    ids of the others, each with how often it occurs.
    """
    longs = ArrayType(LongType())
    fields = [StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")]
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *fields, StructField("groups_sha256", StringType()), *[StructField(c, longs) for c in ("exact", "exact_times", "pairs", "pair_times")], StructField("is_document", IntegerType())])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, aligner = to_arrow_schema(schema), _aligner(first, second)
        totals = np.zeros(len(aligner.identity), np.int64)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n_a, n_b, n, groups, exact, others = aligner.align(text.as_py() or "") or (0, 0, 0, "", NOTHING, NOTHING)
                exact, exact_times = np.unique(exact, return_counts=True)
                pairs, pair_times = np.unique(others, return_counts=True)
                totals[exact] += exact_times
                digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                rows.append((doc_id, n_a, n_b, n, int(exact_times.sum() + pair_times.sum()), digest, exact, exact_times, pairs, pair_times, 1))
            if rows:
                yield arrow_batch(arrow, *map(list, zip(*rows)))
        seen = np.flatnonzero(totals)
        yield arrow_batch(arrow, [None], [0], [0], [0], [0], [""], [seen], [totals[seen]], [[]], [[]], [0])

    return docs.select("doc_id", "text").mapInArrow(aligned, schema)


def pair_counts(aligned: DataFrame, identity: np.ndarray) -> DataFrame:
    """`pair`, its `count` over the corpus, and whether that is the highest of its second id (`best`)."""

    def listed(rows: DataFrame, ids: str, times: str) -> DataFrame:
        return rows.select(F.explode(F.arrays_zip(F.col(ids).alias("pair"), F.col(times).alias("times"))).alias("e")).select("e.pair", "e.times")

    # Ids with the same bytes in both vocabularies: at most as many as the first one has.
    same = aligned.sparkSession.createDataFrame([(int(a), (int(a) << SECOND_BITS) + int(identity[a])) for a in np.flatnonzero(identity >= 0)], "id bigint, both bigint")
    exact = listed(aligned.where("is_document = 0"), "exact", "exact_times").groupBy(F.col("pair").alias("id")).agg(F.sum("times").alias("times"))
    exact = exact.join(F.broadcast(same), "id").select(F.col("both").alias("pair"), "times")
    counts = listed(aligned.where("is_document = 1"), "pairs", "pair_times").union(exact).groupBy("pair").agg(F.sum("times").alias("count"))
    second = F.col("pair").bitwiseAND((1 << SECOND_BITS) - 1)
    highest = counts.groupBy(second.alias("second")).agg(F.max("count").alias("highest"))
    # One row for each id of the second vocabulary.
    return counts.withColumn("second", second).join(F.broadcast(highest), "second").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def frequent_from(counts: DataFrame, limit: int) -> int:
    """The least power of two such that at most `limit` pairs have that count or more."""
    sizes = {r.power: r.n for r in counts.groupBy(F.floor(F.log2("count")).cast("int").alias("power")).agg(F.count("*").alias("n")).collect()}
    held, power = 0, max(sizes, default=0) + 1
    while power > 0 and held + sizes.get(power - 1, 0) <= limit:
        power -= 1
        held += sizes.get(power, 0)
    return 1 << power


def align_tokenizers(docs: DataFrame, first_path: str, second_path: str, *, limit: int = BROADCAST_PAIRS) -> tuple[DataFrame, DataFrame]:
    """How every document's tokens align, and the corpus-wide counts of linked id pairs.

    Takes `doc_id` and `text`; a byte-level vocabulary (.json) and one with a
    mark for spaces (.model), of which the second puts a space before each
    text. Groups are cut where tokens of both end; two tokens are linked if
    they share bytes. The first table has `doc_id`, `n_a`, `n_b`, `n_groups`,
    `n_links`, `n_best` (links whose pair is the most frequent one of its
    second id), `count_sum` (counts of the pairs, over links) and
    `groups_sha256`. Null and empty texts, and texts with a letter that a
    vocabulary can't restore, have zeros and ''. Repeated rows count each for
    itself, other columns are ignored, an empty table gives no rows. The
    second table has `pair` (first id, shifted by 24 bits, plus second),
    `count` and `best`. Up to `limit` pairs travel to the tasks.
    """
    first, second = file_bytes(first_path), file_bytes(second_path)
    spark = docs.sparkSession
    folder = work_dir(spark, "token-alignment")
    align_documents(docs, first, second).write.parquet(f"{folder}/documents")
    aligned = spark.read.parquet(f"{folder}/documents")
    identity = Aligner(first, second).identity
    pair_counts(aligned, identity).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")
    least = frequent_from(counts, limit)
    table = counts.where(F.col("count") >= least).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast((table["pair"].to_numpy(), table["count"].to_numpy(), table["best"].to_numpy().astype(np.int64)))
    same = np.where(identity >= 0, (np.arange(len(identity)) << SECOND_BITS) + identity, -1)
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    schema = StructType([*[aligned.schema[c] for c in kept], StructField("n_best", LongType()), StructField("count_sum", LongType()), StructField("rare", ArrayType(LongType())), StructField("rare_times", ArrayType(LongType()))])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        pairs, count, best = known.value
        for batch in slices(batches):
            n_best, count_sum, rare, rare_times = [], [], [], []
            for exact, exact_times, others, other_times in zip(*(batch.column(i) for i in range(len(kept), len(kept) + 4))):
                linked = np.concatenate([same[exact.values.to_numpy()], others.values.to_numpy()])
                times = np.concatenate([exact_times.values.to_numpy(), other_times.values.to_numpy()])
                place = np.searchsorted(pairs, linked)
                found = np.append(pairs, -1)[place] == linked
                place = place[found]
                n_best.append(int(times[found] @ best[place]))
                count_sum.append(int(times[found] @ count[place]))
                rare.append(linked[~found])
                rare_times.append(times[~found])
            yield arrow_batch(arrow, *[batch.column(i) for i in range(len(kept))], n_best, count_sum, rare, rare_times)

    found = aligned.where("is_document = 1").select(*kept, "exact", "exact_times", "pairs", "pair_times").mapInArrow(summed, schema)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    if least == 1:
        return found.select(columns), counts
    found.write.parquet(f"{folder}/sums")
    found = spark.read.parquet(f"{folder}/sums")
    # Rows with equal ids and groups are alike in all that follows, so they may share their rare pairs' sums.
    alike = F.xxhash64("doc_id", "groups_sha256")
    rare = found.withColumn("alike", alike).dropDuplicates(["alike"]).select("alike", F.explode(F.arrays_zip(F.col("rare").alias("pair"), F.col("rare_times").alias("times"))).alias("e"))
    rare = rare.select("alike", "e.*").join(counts.where(F.col("count") < least), "pair")
    more = rare.groupBy("alike").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("count")).alias("more_count"))
    whole = found.withColumn("alike", alike).join(more, "alike", "left")
    whole = whole.withColumns({"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_count", F.lit(0))})
    return whole.select(columns), counts
