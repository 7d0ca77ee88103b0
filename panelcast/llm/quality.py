"""Clean texts line by line, then drop documents that are not worth keeping.

Navigation bars, symbol noise, shouting and licence notices sit on lines of
their own, often inside good documents. So each line is judged first and the
failing ones are removed. A document is rejected only if that takes too much of
its text, or if the whole of it is too short or repeats itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from panelcast.llm.workers import arrow_batch, slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
BOILERPLATE = re.compile(
    r"licensed under|all rights reserved|copyright|terms of (?:use|service)|privacy policy|cookie policy|accept cookies|enable javascript|lorem ipsum|©",
    re.IGNORECASE,
)
LEAST_WORDS = 20
WINDOW = 8
MOST_REPEATED_PERCENT = 30
# A line fails with so many symbols, or exclamation marks, for each of its words.
MOST_SYMBOLS_A_WORD = 0.25
MOST_CALLS_A_WORD = 0.5
# Lines up to this length fail if they hold a boilerplate phrase; longer ones may speak about it.
BOILERPLATE_WORDS = 30
MOST_LOST = 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Words that lie in a run of `window` words found twice or more in the text, the first occurrence included."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    found, covered, end = Counter(runs), 0, 0
    for start, run in enumerate(runs):
        if found[run] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def line_fails(line: str, words: list[str]) -> bool:
    """Whether a line is navigation or symbol noise, shouting, or a short boilerplate notice."""
    n = len(words)
    return (
        len(SYMBOL.findall(line)) >= MOST_SYMBOLS_A_WORD * n
        or line.count("!") >= MOST_CALLS_A_WORD * n
        or (n <= BOILERPLATE_WORDS and BOILERPLATE.search(line) is not None)
    )


def judge(text: str) -> tuple[str, int, int, int, int, int, bool, bool]:
    """The text without its failing lines, the measures, and whether the document fails as a whole or is kept."""
    words, seen = [], set()
    repeated_lines = lost = 0
    left = []
    for line in text.split("\n"):
        own = WORD.findall(line)
        if own:
            repeated_lines += line in seen
            seen.add(line)
            words += own
            # A call needs two words at least: a single "Stop!" is ordinary text.
            if len(own) > 1 and line_fails(line, own):
                lost += sum(map(len, own))
                continue
        left.append(line)
    n, size = len(words), sum(map(len, words))
    repeated = repeated_words(words)
    failed = n < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * n
    return "\n".join(left), n, size, len(SYMBOL.findall(text)), repeated_lines, repeated, failed, not failed and lost <= MOST_LOST * size


def clean(docs: DataFrame) -> DataFrame:
    """Every row as `document`, with its text `cleaned`, the measures, `base_failed` and `kept`.

    `docs` needs `text`; its other columns stay inside `document`. The
    measures are of the whole text: words, characters in words, symbols, lines
    equal to an earlier one, and words in repeated runs. A null or empty text
    has no words and is not kept. Repeated rows are judged each for itself. An
    empty table gives no rows.
    """
    schema = StructType(
        [
            StructField("document", docs.schema),
            StructField("cleaned", StringType()),
            *[StructField(name, LongType()) for name in MEASURES],
            StructField("base_failed", BooleanType()),
            StructField("kept", BooleanType()),
        ]
    )

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in slices(batches):
            columns = zip(*[judge(text.as_py() or "") for text in batch.column(1)]) if batch.num_rows else [()] * 8
            yield arrow_batch(arrow, batch.column(0), *map(list, columns))

    return docs.select(F.struct("*").alias("document"), F.col("text").alias("judged_text")).mapInArrow(judged, schema)
