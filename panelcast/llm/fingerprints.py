"""Fingerprint texts by their closed syncmers.

A run of K words is a closed syncmer if the smallest of its inner runs of S
words, by hash, stands at its start or its end. Whether a run is chosen depends
on its own words alone, never on its surroundings, so a passage keeps its
anchors wherever it moves, and an edit only changes the anchors that touch it.
All of it is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 5
S = 2
RANGES_PER_PARTITION = 4
BOUNDS_PER_STEP = 256


def _let(value: Column, use) -> Column:
    """`use(value)` with the value computed once per row, although `use` reads it for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def anchors(text: Column) -> Column:
    """The hashes of a text's closed syncmers, in text order; of a text without any, the hash of the text.

    Words are what stands between spaces. The borders of the text count as
    words, so that its first and last words weigh as much as the others. A
    null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    border = F.array(*[F.lit("")] * S)

    def inner_runs(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(words) - S), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(S)]))

    def chosen(runs: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            inside = [F.get(runs, i + j) for j in range(1, K - S + 1)]
            smallest = F.least(first, *inside)
            closed = inside[-1].isNotNull() & ((smallest == first) | (smallest == inside[-1]))
            return F.when(closed, F.xxhash64(first, *inside))

        return F.array_compact(F.transform(runs, anchor))

    found = _let(_let(F.concat(border, F.split(text, " "), border), inner_runs), chosen)
    return _let(found, lambda a: F.when(F.size(a) > 0, a).otherwise(F.array(F.xxhash64(text))))


def likeness(a: Column, b: Column) -> Column:
    """Distinct anchors that two texts share, as a part of those of both: 0 (none) to 1 (the same)."""
    return 2.0 * F.size(F.array_intersect(a, b)) / (F.size(F.array_distinct(a)) + F.size(F.array_distinct(b)))


def as_string(found: Column) -> Column:
    """Anchors as hexadecimal text of 8 digits each, in text order."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.lower(F.hex(h.bitwiseAND(0xFFFFFFFF))), 8, "0")), "")


def _position(value: Column, starts: list) -> Column:
    """How many of the ascending `starts` are not above the value, less one; looked up in two steps."""
    steps = [starts[i : i + BOUNDS_PER_STEP] for i in range(0, len(starts), BOUNDS_PER_STEP)]

    def below(bounds: Column) -> Column:
        return F.size(F.filter(bounds, lambda b: b <= value))

    step = F.greatest(below(F.array(*[F.lit(s[0]) for s in steps])) - 1, F.lit(0))
    within = F.get(F.array(*[F.array(*map(F.lit, s)) for s in steps]), step)
    return F.greatest(step * BOUNDS_PER_STEP + below(within) - 1, F.lit(0))


def in_id_ranges(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` dealt into ranges of ids, so that each row stands beside the next one.

    Ranges start at ids found in the table. The row at a start also goes to
    the range before it, as a `guest` behind that range's last row, and the
    first row of all follows the last one. So the texts move once, and no task
    needs more than its ranges. There are a few ranges for each shuffle
    partition; their starts are the only values that reach the driver.
    """
    count = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / count for i in range(count)]
    starts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * count))).first()[0] or [0]))
    at = _position(F.col("doc_id"), starts)
    own = F.struct(F.coalesce(at, F.lit(0)).alias("range"), F.lit(False).alias("guest"))
    before = F.struct(F.when(at > 0, at - 1).otherwise(len(starts) - 1).alias("range"), F.lit(True).alias("guest"))
    is_start = F.col("doc_id").isNull() | F.col("doc_id").isin(starts)
    placed = docs.select("doc_id", "text", F.explode(F.when(is_start, F.array(own, before)).otherwise(F.array(own))).alias("place"))
    return placed.select("place.*", "doc_id", "text").repartition("range")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the same text with its last quarter replaced, and compare it with both that and the next text.

    Takes `doc_id` and `text`, and ignores other columns. The replacement is
    the start of the text with the next `doc_id` (after the last: the first),
    as long as the part replaced or all of it. Returns `doc_id`, `n_chars`,
    `edited` (text), `anchors`, `edited_anchors` (arrays of hashes),
    `near_edited` and `near_next`. Null texts count as empty; rows with equal
    ids follow each other by text; a null id comes first. An empty table gives
    no rows.
    """
    texts = in_id_ranges(docs).withColumn("text", F.coalesce("text", F.lit(""))).withColumn("anchors", anchors(F.col("text")))
    following = Window.partitionBy("range").orderBy("guest", F.col("doc_id").asc_nulls_first(), "text")
    pairs = texts.select("*", F.lead("text").over(following).alias("next_text"), F.lead("anchors").over(following).alias("next_anchors")).where(~F.col("guest"))
    n = F.length("text")
    replaced = F.floor(n / 4).cast("int")
    edited = pairs.withColumn("edited", F.concat(F.col("text").substr(F.lit(1), n - replaced), F.col("next_text").substr(F.lit(1), replaced)))
    edited = edited.withColumn("edited_anchors", anchors(F.col("edited")))
    return edited.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        "edited",
        "anchors",
        "edited_anchors",
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"),
    )
