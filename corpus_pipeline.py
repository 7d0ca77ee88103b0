"""Turn raw documents into packed training sequences.

Each stage reads what the one before it kept, from a table of its own, so a
lost executor never costs more than the running stage:

1. quality rules: failing lines go, then documents that lost too much or are
   too short or repetitive as a whole;
2. line dedup: lines that repeat an earlier one go, and documents left without
   a word;
3. near duplicates: one document of each group stays;
4. secrets: credentials are replaced by a mark;
5. packing: token ids are placed in sequences of 4096.

All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import line_dedup, near_duplicates, packing, quality, secrets
from panelcast.llm.queries import documents, vocabulary
from panelcast.session import work_dir


def _with_text(rows: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of `docs`, held in `document`, with another text and its length."""
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return rows.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _with_text(quality.clean(docs).where("kept"), docs, F.col("cleaned"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    cleaned = line_dedup.without_repeated_lines(docs)
    emptied = (F.size("repeated") > 0) & ~F.col("text").rlike(r"\S")
    return _with_text(cleaned.where(~emptied), docs, F.col("text"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _with_text(secrets.scan(docs), docs, secrets.redact(F.col("document.text"), F.col("found")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written to a table and read back."""
    docs = documents(spark, folder)
    path = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
