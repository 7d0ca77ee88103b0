"""Pack tokenized documents into training sequences of equal attention cost.

The time a sequence takes in training is linear in its tokens plus quadratic
in the length of each document in it, since attention stays within a document.
Each group of documents is dealt out in descending length, every one to the
cheapest sequence that still has room for it, so that no sequence of a batch
keeps the others waiting.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from panelcast.llm.bpe import byte_letters
from panelcast.llm.workers import Remembered, arrow_batch, file_bytes, per_worker

SEQUENCE_TOKENS = 4096
END_ID = 2
MODEL_WIDTH = 4096
GROUP_TOKENS = 4_000_000
# Words of composed Latin letters, digits and common signs, and how the vocabulary splits them.
LATIN = re.compile(r"[\n!-;=?-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*")
LATIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^\na-z0-9\u00df-\u00f6\u00f8-\u00ff]+")


def attention_cost(tokens, width: int = MODEL_WIDTH):
    """Relative training cost of one document piece: 1 per token, plus its share of attention over the piece.

    A transformer layer of width d spends about 24 d^2 operations on a token
    and 4 d on each position that the token attends to.
    """
    return tokens + tokens * tokens / (6.0 * width)


def word_encoder(vocabulary: bytes) -> Remembered:
    """Ids (little-endian unsigned 32-bit) of a text without spaces, under a vocabulary that drops white space.

    Latin words take a short way: the vocabulary marks word ends, and with a
    space as that mark it is an ordinary byte-pair vocabulary in which letters
    join the mark first. Everything else goes through the full tokenizer.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    described, letters = json.loads(vocabulary), byte_letters()
    ranks = {}
    for token, i in described["model"]["vocab"].items():
        word = token.removesuffix("</w>")
        ranks[bytes(letters[c] for c in word) + b" " * (word != token)] = i
    marked = Encoding(f"words-{zlib.crc32(vocabulary)}", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(word: str) -> bytes:
        if LATIN.fullmatch(word):
            parts = LATIN_PARTS.findall(word.lower())
            return array("I", marked.encode_ordinary(" ".join(parts) + " ")).tobytes() if parts else b""
        return np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    return Remembered(encode)


def deal_out(lengths: list[int], capacity: int = SEQUENCE_TOKENS, width: int = MODEL_WIDTH) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these lengths; pieces as (document, start, length, sequence, offset).

    The sequences hold exactly the group's tokens: as many of `capacity` as
    fill up, and one for each power of two in the remainder, so none needs
    padding. A document is cut only where it is longer than a sequence or no
    sequence has room for all of it.
    """
    total = sum(lengths)
    rest = total % capacity
    sizes = [capacity] * (total // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    room = np.array(sizes, np.int64)
    cost = np.zeros(len(sizes))
    pieces, opened, left = [], 0, []
    for document, length in enumerate(lengths):
        whole = length // capacity
        for k in range(whole):
            pieces.append((document, k * capacity, capacity, opened, 0))
            room[opened] = 0
            opened += 1
        if length % capacity:
            left.append((length % capacity, document, whole * capacity))
    left.sort(key=lambda x: (-x[0], x[1]))
    for length, document, start in left:
        while length:
            fits = room >= length
            if fits.any():
                sequence = int(np.where(fits, cost, np.inf).argmin())
            else:
                sequence = int(room.argmax())
            taken = min(length, int(room[sequence]))
            pieces.append((document, start, taken, sequence, sizes[sequence] - int(room[sequence])))
            room[sequence] -= taken
            cost[sequence] += attention_cost(taken, width)
            start, length = start + taken, length - taken
    pieces.sort(key=lambda p: (p[3], p[4]))
    return pieces


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    *,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    width: int = MODEL_WIDTH,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Pieces of documents with their place in a sequence, and their ids as little-endian unsigned 32-bit integers.

    Takes `doc_id` and `text` and ignores other columns. Each document's ids
    are followed by `end_id`; a null text counts as empty and gives that one
    id. Repeated rows are packed each for itself. An empty table gives no
    rows. Every task packs its own rows in groups of about `group_tokens`
    tokens, so nothing is shuffled and memory is bounded by a group and the
    longest text. `sequence_id` is unique in the result; its upper bits are
    the task's partition. `capacity` must be a power of two.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    vocabulary = file_bytes(vocabulary_path)
    name = f"word-encoder-{zlib.crc32(vocabulary)}"
    long = LongType()
    schema = StructType(
        [
            StructField("doc_id", docs.schema["doc_id"].dataType),
            StructField("start", long),
            StructField("length", long),
            StructField("ids", BinaryType()),
            StructField("doc_tokens", long),
            StructField("sequence_id", long),
            StructField("offset", long),
        ]
    )
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = per_worker(name, lambda: word_encoder(vocabulary))
        arrow = to_arrow_schema(schema)
        first = TaskContext.get().partitionId() << 33

        def flush(group: list[tuple[object, bytes]]) -> pa.RecordBatch:
            nonlocal first
            lengths = [len(ids) // 4 for _, ids in group]
            pieces = deal_out(lengths, capacity, width)
            out = arrow_batch(
                arrow,
                [group[d][0] for d, *_ in pieces],
                [start for _, start, *_ in pieces],
                [length for _, _, length, *_ in pieces],
                [group[d][1][4 * start : 4 * (start + length)] for d, start, length, *_ in pieces],
                [lengths[d] for d, *_ in pieces],
                [first + sequence for *_, sequence, _ in pieces],
                [offset for *_, offset in pieces],
            )
            first += 1 + max(sequence for *_, sequence, _ in pieces)
            return out

        group, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = b"".join([words[w] for w in (text.as_py() or "").split(" ")]) + end
                group.append((doc_id, ids))
                held += len(ids) // 4
                if held >= group_tokens:
                    yield flush(group)
                    group, held = [], 0
        if group:
            yield flush(group)

    return docs.select("doc_id", "text").mapInArrow(packed, schema)
