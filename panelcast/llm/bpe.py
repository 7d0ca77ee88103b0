"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has one encoding, and that encoding ends in one token.
A token that matches at the end of a prefix is that last token exactly if it is
compatible with the last token of the prefix before it, that is, if the two
stay apart when merged from scratch. One pass over an automaton's matches so
finds the last token of every prefix, in time linear in the word, and the ids
follow from the end backwards. Merges are never replayed.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from panelcast.llm.workers import Remembered, arrow_batch, file_bytes, per_worker, slices

# How byte-level vocabularies split a text into words before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COMPATIBLE_PAIRS = 2_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from 256 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixEncoder:
    """Encodes and decodes with the vocabulary of a byte-level BPE file."""

    def __init__(self, vocabulary: bytes):
        import ahocorasick

        described = json.loads(vocabulary)
        letters = byte_letters()
        ids = described["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in described["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.merged_at: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(described["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self.merged_at[pair] = rank
            self.parts.setdefault(ids[left + right], (*pair, rank))
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if token not in self.special:
                self.automaton.add_word(self.bytes_of[i].decode("latin-1"), (i, len(token)))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words = Remembered(lambda word: np.array(self.encode_word(word), "<u4").tobytes())
        self.split = regex.compile(WORDS)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def compatible(self, left: int, right: int) -> bool:
        """Whether neighbouring tokens stay apart when their bytes are merged in order of rank.

        Goes back in time: the later of the two merges at the boundary is
        undone until single bytes remain. The tokens are incompatible if at
        some moment the parts then facing each other would have merged before
        either was merged away. Equal ranks merge from left to right.
        """
        until_left = until_right = inf
        while True:
            rank = self.merged_at.get((left, right), inf)
            if rank < until_left and rank <= until_right:
                return False
            _, left_end, made_left = self.parts.get(left, (0, 0, -1))
            right_start, _, made_right = self.parts.get(right, (0, 0, -1))
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                left, until_left = left_end, made_left
            else:
                right, until_right = right_start, made_right

    def encode_word(self, word: str) -> list[int]:
        raw = word.encode()
        last: list[tuple[int, int] | None] = [None] * (len(raw) + 1)
        pairs = self.pairs
        if len(pairs) > COMPATIBLE_PAIRS:
            pairs.clear()
        for end, match in self.automaton.iter(raw.decode("latin-1")):
            end += 1
            if last[end] is not None:
                continue
            token, size = match
            if size < end:
                before = last[end - size]
                if before is None:
                    continue
                pair = before[0], token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self.compatible(*pair)
                if not fits:
                    continue
            last[end] = match
        ids, end = [], len(raw)
        while end:
            token, size = last[end]
            ids.append(token)
            end -= size
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; strings of special tokens give their id."""
        words = self.words
        if self.split_special is None or not any(s in text for s in self.special):
            return b"".join([words[w] for w in self.split.findall(text)])
        parts = self.split_special.split(text)
        return b"".join(np.array([self.special[p]], "<u4").tobytes() if i % 2 else b"".join([words[w] for w in self.split.findall(p)]) for i, p in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_and_decode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """`ids` (little-endian unsigned 32-bit integers) of each row of `doc_id` and `text`, and the text `decoded` from them.

    A null or empty text has no ids and decodes to an empty text. Other
    columns are ignored, repeated rows are encoded each for itself, an empty
    table gives no rows.
    """
    vocabulary = file_bytes(vocabulary_path)
    name = f"prefix-encoder-{zlib.crc32(vocabulary)}"
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), StructField("ids", BinaryType()), StructField("decoded", StringType())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(name, lambda: PrefixEncoder(vocabulary))
        arrow = to_arrow_schema(schema)
        for batch in slices(batches):
            ids = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
            yield arrow_batch(arrow, batch.column(0), ids, [encoder.decode(x) for x in ids])

    return docs.select("doc_id", "text").mapInArrow(coded, schema)
