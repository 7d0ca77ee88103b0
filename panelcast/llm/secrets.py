"""Find credentials in texts, also those that only show by their parts together.

Strong patterns are reported wherever they match. Weak candidates (a user name,
a key-like string, an address) are common in harmless text; they are reported
only if a part of another role stands within reach: an identifier beside a
secret, or either beside the endpoint that it opens. Parts are linked by an
interval join within each text. All of it is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strong patterns: the group that must reach a least length, and that length.
# Runs of letters and digits are matched whole, so their least length stands in the pattern.
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG = {
    "assign": (ASSIGNED, 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
# Weak patterns, named for the part of a credential that they may be.
WEAK = {
    "identifier": r"\b(?i:client_?id|user_?name|user|login|account)\b\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]{3,}",
    "key": r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}",
    "endpoint": r"\b[a-z][a-z0-9+.-]{1,15}://[A-Za-z0-9.-]+[^\s\"'<>]*",
}
ROLES = {"assign": "key", "access": "identifier", "hex": "key"}
KINDS = [*STRONG, *WEAK]
REACH = 200
SPAN = "array<struct<start:bigint,kind:int,end:bigint>>"


def spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Where a pattern matches: start, number of the kind and exclusive end, in code points.

    Positions follow from the lengths of the matches and of the text between them.
    """
    matches = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        found = F.when(F.length(x["value"]) >= least, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(found.alias("found"), F.coalesce(end, start).alias("at"))

    nothing = F.array().cast(SPAN)
    begin = F.struct(nothing.alias("found"), F.lit(0).cast("long").alias("at"))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(matches, begin, step, lambda state: state["found"])).otherwise(nothing)


def span_string(found: Column) -> Column:
    """`kind:start:end` of each span, comma-joined, in order of start and then of kind."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def linked_parts(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """The weak spans of `doc_id`, `text_key` and `found` with a part of another role at most `reach` characters away.

    Spans meet in stretches of `reach` characters of one text, so a text with
    many of them is no hot key, and a stretch holds a bounded number of them.
    """
    roles = F.array(*[F.lit(ROLES.get(kind, kind)) for kind in KINDS])
    each = parts.select("doc_id", "text_key", F.explode("found").alias("span")).distinct()
    each = each.select("*", F.get(roles, F.col("span.kind")).alias("role"))
    last = F.floor(F.col("span.end") / reach)
    weak = each.where(F.col("span.kind") >= len(STRONG)).select("*", F.explode(F.sequence(F.floor(F.col("span.start") / reach) - 1, last + 1)).alias("stretch"))
    other = each.select("doc_id", "text_key", F.col("span").alias("beside"), F.col("role").alias("other_role"), F.explode(F.sequence(F.floor(F.col("span.start") / reach), last)).alias("stretch"))
    w, o = weak.alias("w"), other.alias("o")
    near = (F.col("w.span.start") - F.col("o.beside.end") <= reach) & (F.col("o.beside.start") - F.col("w.span.end") <= reach)
    same = F.col("w.doc_id").eqNullSafe(F.col("o.doc_id")) & (F.col("w.text_key") == F.col("o.text_key")) & (F.col("w.stretch") == F.col("o.stretch"))
    linked = w.join(o, same & near & (F.col("w.role") != F.col("o.other_role")), "left_semi")
    return linked.groupBy("doc_id", "text_key").agg(F.collect_set("span").alias("linked"))


def scan(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """All columns of each row as `document`, its strong spans as `base`, and all reported ones as `found`.

    `docs` has `doc_id` and `text`. Spans are in order of start, then of kind;
    a null text has none. Repeated rows get the same spans. An empty table
    gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    strong = F.array_sort(F.concat(*[spans(text, kind, *how) for kind, how in STRONG.items()]))
    keyed = docs.select(F.struct("*").alias("document"), F.col("doc_id"), F.xxhash64("text").alias("text_key"), strong.alias("base"))
    any_weak = F.regexp_like("text", F.lit("|".join(WEAK.values())))
    weak = [spans(text, kind, pattern) for kind, pattern in WEAK.items()]
    parts = docs.where(any_weak).select("doc_id", F.xxhash64("text").alias("text_key"), F.concat(strong, *weak).alias("found"))
    links = linked_parts(parts, reach).alias("l")
    k = keyed.alias("k")
    joined = k.join(links, F.col("k.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.col("k.text_key") == F.col("l.text_key")), "left")
    return joined.select("document", "base", F.when(F.col("linked").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "linked"))).alias("found"))


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """The text with each reported span, or group of overlapping ones, replaced by a mark."""

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        gap = text.substr(state["at"].cast("int") + 1, (s["start"] - state["at"]).cast("int"))
        return F.struct(
            F.when(fresh, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"),
            F.greatest(s["end"], state["at"]).alias("at"),
        )

    begin = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    rest = F.aggregate(found, begin, step, lambda s: F.concat(s["out"], text.substr(s["at"].cast("int") + 1, F.length(text))))
    return F.when(F.size(found) > 0, rest).otherwise(text)
