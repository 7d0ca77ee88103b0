"""Each corpus operator applied to a whole folder of tables, with production settings.

Every function takes `(spark, folder)` and reads `documents` (`doc_id`, `text`,
`lang`, `source`, `n_chars`). Vocabulary files are looked up in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import alignment, bpe, fingerprints, line_dedup, near_duplicates, packing, passages, quality, secrets, token_counts, token_files, toxicity, whitening
from panelcast.session import work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(documents(spark, folder), vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(documents(spark, folder), vocabulary("piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(documents(spark, folder), vocabulary("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to a new store and read it back: position, length and checksum of each."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path, vocabulary("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def fingerprints_of_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of its edited version, and how alike text, edit and next text are by them."""
    compared = fingerprints.fingerprint_edits(documents(spark, folder))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_string(F.col("anchors")).alias("fingerprint"),
        fingerprints.as_string(F.col("edited_anchors")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every text: counts of the strong patterns, a digest of their spans, and all spans reported."""
    scanned = secrets.scan(documents(spark, folder).select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return scanned.select(
        "document.doc_id",
        *map(count, secrets.STRONG),
        F.sha2(secrets.span_string(F.col("base")), 256).alias("base_sha256"),
        secrets.span_string(F.col("found")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every text, and whether it is kept once its failing lines are gone."""
    return quality.clean(documents(spark, folder).select("doc_id", "text")).select("document.doc_id", *quality.MEASURES, "base_failed", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text, by a classifier that never saw the fifth of the documents that is held out."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    classifier = toxicity.train(docs.where(~held_out), labels)
    return toxicity.score(docs, classifier).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, and whether it is the one that stays."""
    return near_duplicates.near_duplicates(documents(spark, folder)).select("doc_id", "class_id", "kept")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every text without the lines that repeat earlier ones, and where each removed line stood first."""
    cleaned = line_dedup.without_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    lines = F.size(F.split(F.coalesce("document.text", F.lit("")), "\n"))
    return cleaned.select("document.doc_id", lines.alias("n_lines"), F.size("repeated").alias("n_repeated"), "repeated", "text")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its eight leading components, each scaled to variance 1."""
    return whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary align in every text."""
    return alignment.align_tokenizers(documents(spark, folder), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))[0]


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every text repeat a passage of an earlier document, and a digest of the others."""
    kept = passages.without_repeated_passages(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
