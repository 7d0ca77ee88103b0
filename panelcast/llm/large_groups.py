"""Find what is alike within large groups of texts or lines, whichever members it is.

Comparing a large group with one of its members links most of it, but not two
members that are alike and both unlike that one. Groups that such links leave
in several parts are compared in full here, block by block, so that pairs
never become rows. Two sets of runs are passed over only if they are linked
already or if their signatures prove that they differ too much.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import stable

BLOCK_MEMBERS = 1_000
BLOCK_BYTES = 8_000_000
SIGNATURE_BITS = 2_048


def signature(runs: np.ndarray) -> np.ndarray:
    """For each remainder of a hash, whether an odd number of `runs` has it.

    Two signatures differ in at most as many bits as there are runs in only one of the sets.
    """
    odd = np.bincount((runs % np.uint64(SIGNATURE_BITS)).astype(np.int64), minlength=SIGNATURE_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def links_between(first: np.ndarray, second: np.ndarray, runs: list[np.ndarray], parts: np.ndarray, least: float, similar: Callable, distinct: Callable = np.unique) -> list[tuple[int, int]]:
    """Pairs of one member of `first` and one of `second` that connect all that is alike and not in one part yet."""
    sets = [distinct(r) for r in runs]
    sizes = np.array([len(r) for r in sets])
    signatures = np.array([signature(r) for r in sets])
    parts, found = parts.copy(), []
    for i in first.tolist():
        apart = second[parts[second] != parts[i]]
        differing = np.maximum(np.bitwise_count(signatures[apart] ^ signatures[i]).sum(1, dtype=np.int64), np.abs(sizes[apart] - sizes[i]))
        for j in apart[differing * (1 + least) <= (sizes[apart] + sizes[i]) * (1 - least) + 1e-6].tolist():
            if parts[i] != parts[j] and similar(runs[i], runs[j]):
                parts[parts == parts[j]] = parts[i]
                found.append((i, j))
    return found


def missing_links(groups: DataFrame, roots: DataFrame, runs_of: Callable[[DataFrame], DataFrame], least: float, similar: Callable, distinct: Callable = np.unique) -> DataFrame | None:
    """Links (`a`, `b`) that `roots` lacks between members of the same group; None if every group is in one part.

    `groups` has a `value` for each group and its `node`s, and `roots` the
    `root` of each linked node. `runs_of` returns `node` and `runs`, the bytes
    of its hashes, for a table of nodes; `similar` compares two arrays of them.
    `distinct` turns one into a set whose likeness is never below what `similar` measures.
    """
    parted = groups.join(roots, "node", "left").select("value", "node", F.coalesce("root", "node").alias("part"))
    members = F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members")
    several = parted.groupBy("value").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("size"), members).where("low <> high")
    once = several.groupBy("size", "members").agg(F.min("value").alias("value")).select("value")
    parted = stable(parted.join(once, "value"))
    if parted.isEmpty():
        return None
    runs = stable(runs_of(parted.select("node").distinct()))
    sized = parted.join(runs.select("node", F.length("runs").alias("bytes")), "node")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("blocks")
    dealt = parted.join(sized.groupBy("value").agg(blocks), "value").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("value", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "part").join(runs, "node")

    def linked(table: pa.Table) -> pa.Table:
        nodes, block = table["node"].to_numpy(), table["block"].to_numpy()
        hashes = [np.frombuffer(r, np.uint64) for r in table["runs"].to_pylist()]
        first, second = np.flatnonzero(block == table["low"][0].as_py()), np.flatnonzero(block == table["high"][0].as_py())
        pairs = np.array(links_between(first, second, hashes, table["part"].to_numpy(), least, similar, distinct), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})

    return met.groupBy("value", "low", "high").applyInArrow(linked, "a bigint, b bigint")
