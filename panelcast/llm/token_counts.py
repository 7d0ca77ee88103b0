"""Count the tokens of each text without encoding most of it.

A text's count is the sum over its words, because no piece of the vocabulary
reaches over the start of a word. The lengths of the words that are frequent
in the corpus travel to every task as one small table; other words are encoded
where they occur and remembered by the worker. No word is ever shuffled.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from panelcast.llm.workers import Remembered, arrow_batch, file_bytes, per_worker, slices

FREQUENT_WORDS = 10_000
TRACKED_WORDS = 32_768
MERGE_GROUPS = 64
WORD = re.compile(" +[^ ]*")
SPACE_MARK = "\u2581"  # the vocabulary's own sign for a space; in a text it means the same


def frequent_words(docs: DataFrame, count: int = FREQUENT_WORDS, tracked: int = TRACKED_WORDS) -> list[str]:
    """About the `count` most frequent words of all texts, from one bounded sketch per task.

    The sketches are merged in two steps, so that no task reads one for each
    input partition. The choice only affects speed, never a count.
    """
    words = docs.select(F.explode(F.split("text", " ")).alias("word"), (F.spark_partition_id() % MERGE_GROUPS).alias("part"))
    words = words.where(F.length("word").between(1, 32))
    sketches = words.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"))
    # Grouped by a value that is always 0: without a group, tasks without rows send a sketch that can't be combined.
    top = sketches.groupBy((F.col("part") * 0).alias("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    found = top.select(F.expr(f"approx_top_k_estimate(sketch, {count})").alias("top")).first()
    return [x["item"] for x in (found["top"] or [])] if found else []


def word_counter(model: bytes) -> Remembered:
    """Number of pieces of one word with the spaces before it.

    It is encoded behind another word, which adds one piece, since the library
    puts a space of its own before what it encodes.
    """
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    return Remembered(lambda word: len(processor.encode("a" + word)) - 1)


def count_tokens(docs: DataFrame, model_path: str, *, limit: int = 4096, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """`n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) of each row of `doc_id` and `text`.

    A null or empty text has 0 tokens. Other columns are ignored, repeated
    rows are counted each for itself, an empty table gives no rows. Built for
    vocabularies that mark word starts by a leading space mark, with no
    normalization and no piece that holds a word start inside.
    """
    model = file_bytes(model_path)
    name = f"word-counter-{zlib.crc32(model)}"
    counter = word_counter(model)
    known = {" " + word: counter[" " + word] for word in frequent_words(docs, frequent)}
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = per_worker(name, lambda: word_counter(model))
        arrow = to_arrow_schema(schema)
        for batch in slices(batches):
            sizes, counts = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                words = WORD.findall(" " + text.replace(SPACE_MARK, " ")) if text else ()
                sizes.append(len(text.encode()))
                counts.append(sum([known[w] if w in known else rare[w] for w in words]))
            yield arrow_batch(arrow, batch.column(0), sizes, counts)

    rows = docs.select("doc_id", "text").mapInArrow(counted, schema)
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)

