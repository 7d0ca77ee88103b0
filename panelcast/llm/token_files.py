"""Store token ids of documents in compressed blocks that allow reading single documents.

Short documents compress badly on their own. One zstandard dictionary, trained
on id arrays of the corpus, gives each of them the common sequences in advance,
so that every document is compressed separately and can be read without its
neighbours. A store is a folder with two Parquet tables:

- `dictionary`: one row with the dictionary and its hash.
- `blocks`: rows of about `BLOCK_BYTES`. `payload` holds the compressed
  documents one after another, `ends` where each of them ends in it, `doc_ids`
  and `tokens` their ids and lengths, `tokens_before` the tokens ahead of the
  block in its shard, `dictionary` the hash of the dictionary that it needs.

Documents are in ascending `doc_id` order within and across shards. Spark's
writer commits the tables, so lost or repeated tasks leave no trace.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from panelcast.llm.bpe import WORDS, PrefixEncoder, byte_letters
from panelcast.llm.workers import arrow_batch, file_bytes, per_worker

END_ID = 2
BLOCK_BYTES = 4_000_000
DICTIONARY_BYTES = 65_536
SAMPLE_DOCUMENTS = 1_000
SAMPLE_TOKENS = 4_096
LEVEL = 3


def byte_pair_encoder(vocabulary: bytes):
    """An encoder for a byte-level BPE vocabulary file; special tokens in a text give their id."""
    from tiktoken import Encoding

    described, letters = json.loads(vocabulary), byte_letters()
    special = {x["content"]: x["id"] for x in described["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
    return Encoding(f"bpe-{zlib.crc32(vocabulary)}", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def _encoder(vocabulary: bytes):
    return per_worker(f"byte-pair-encoder-{zlib.crc32(vocabulary)}", lambda: byte_pair_encoder(vocabulary))


def _encoded(encoder, text: str | None, end: bytes, vocabulary: bytes) -> bytes:
    try:
        return encoder.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + end
    except ValueError:  # runs of millions of spaces exceed the stack of its pattern matcher
        slower = per_worker(f"prefix-encoder-{zlib.crc32(vocabulary)}", lambda: PrefixEncoder(vocabulary))
        return slower.encode(text) + end


def train_dictionary(docs: DataFrame, vocabulary: bytes, *, size: int = DICTIONARY_BYTES, sample: int = SAMPLE_DOCUMENTS) -> bytes:
    """A zstandard dictionary from the id arrays of at most `sample` documents, chosen by a hash.

    Only hashes below a limit are sorted, so that what tasks send together
    stays near the size of the sample, however many they are. Of a long document, `SAMPLE_TOKENS` tokens are used. Samples too small to
    train on serve as the dictionary themselves.
    """
    import zstandard

    encoder = byte_pair_encoder(vocabulary)
    limit = min(2**63 - 1, int(1.5 * sample / max(1, docs.count()) * 2**64) - 2**63)
    hashed = docs.select(F.substring("text", 1, 8 * SAMPLE_TOKENS).alias("text"), F.xxhash64("doc_id", "text").alias("order"))
    chosen = hashed.where(F.col("order") <= limit).dropDuplicates(["order"]).orderBy("order").limit(sample)
    arrays = [_encoded(encoder, row["text"], b"", vocabulary)[: 4 * SAMPLE_TOKENS] for row in chosen.collect()]
    try:
        return zstandard.train_dictionary(size, arrays, k=256, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(arrays)[-size:]


def write_token_files(docs: DataFrame, path: str, vocabulary_path: str, *, end_id: int = END_ID, block_bytes: int = BLOCK_BYTES) -> None:
    """Encode `doc_id` and `text` and write them as a new store at `path`.

    Every document ends with `end_id`; a null or empty text holds that alone.
    Other columns are ignored. Repeated rows are stored each for itself, a
    null `doc_id` comes first. An empty table gives a store without blocks.
    """
    import numpy as np
    import zstandard

    spark = docs.sparkSession
    vocabulary = file_bytes(vocabulary_path)
    dictionary = train_dictionary(docs, vocabulary)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")

    id_type = docs.schema["doc_id"].dataType
    schema = StructType(
        [
            StructField("shard", LongType()),
            StructField("tokens_before", LongType()),
            StructField("first_id", id_type),
            StructField("last_id", id_type),
            StructField("doc_ids", ArrayType(id_type)),
            StructField("tokens", ArrayType(LongType())),
            StructField("ends", ArrayType(IntegerType())),
            StructField("dictionary", StringType()),
            StructField("payload", BinaryType()),
        ]
    )
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        press = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        arrow = to_arrow_schema(schema)
        shard, before = TaskContext.get().partitionId(), 0
        doc_ids, tokens, ends, payload = [], [], [], bytearray()

        def block() -> pa.RecordBatch:
            return arrow_batch(arrow, [shard], [before], [doc_ids[0]], [doc_ids[-1]], [doc_ids], [tokens], [ends], [digest], [bytes(payload)])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = _encoded(encoder, text.as_py(), end, vocabulary)
                payload += press.compress(ids)
                doc_ids.append(doc_id)
                tokens.append(len(ids) // 4)
                ends.append(len(payload))
                if len(payload) >= block_bytes:
                    yield block()
                    before += sum(tokens)
                    doc_ids, tokens, ends, payload = [], [], [], bytearray()
        if doc_ids:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, schema).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, doc_ids: list | None = None) -> DataFrame:
    """`doc_id`, `start` (tokens of all documents before it), `n_tokens` and `ids` of the stored documents.

    With `doc_ids`, only blocks that can hold them are read, and only those
    documents are decompressed.
    """
    stored = spark.read.parquet(f"{path}/blocks")
    dictionaries = {row["dictionary"]: bytes(row["content"]) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    # One row per shard, that is, per task of the writer: small enough for one sorted window and for a broadcast.
    shards = stored.groupBy("shard").agg(F.min("first_id").alias("first_id"), F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda s, n: s + n)).alias("held"))
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first(), "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("shard_start"))
    if doc_ids is not None:
        wanted = [F.col("first_id").isNull() if i is None else (F.coalesce(F.col("first_id") <= i, F.lit(True)) & (F.col("last_id") >= i)) for i in doc_ids]
        condition = F.lit(False)
        for one in wanted:
            condition = condition | one
        stored = stored.where(condition)
    only = None if doc_ids is None else set(doc_ids)
    schema = StructType([StructField("doc_id", stored.schema["first_id"].dataType), StructField("start", LongType()), StructField("n_tokens", LongType()), StructField("ids", BinaryType())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        press = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(v) if v else None) for k, v in dictionaries.items()}
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for start, ids, tokens, ends, dictionary, payload in zip(*(column.to_pylist() for column in batch.columns)):
                rows, begin = [], 0
                for doc_id, n, end in zip(ids, tokens, ends):
                    if only is None or doc_id in only:
                        rows.append((doc_id, start, n, press[dictionary].decompress(payload[begin:end])))
                    start, begin = start + n, end
                if rows:
                    yield arrow_batch(arrow, *map(list, zip(*rows)))

    placed = stored.join(F.broadcast(shards), "shard")
    return placed.select((F.col("shard_start") + F.col("tokens_before")).alias("start"), "doc_ids", "tokens", "ends", "dictionary", "payload").mapInArrow(documents, schema)
