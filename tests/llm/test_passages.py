"""Repeated passages against a comparison of all windows; texts are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from panelcast.llm import passages


def prose(seed, n, vocabulary=2_000):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def corpus():
    shared, long = prose(1, 60), prose(2, 400)
    edited = [*long[:130], "changed", *long[131:300], "added", *long[300:]]
    repeated = prose(3, 12) * 10
    texts = {
        1: long, 2: prose(4, 100) + shared + prose(5, 80), 3: edited, 4: shared[:50], 5: shared[:49], 6: shared + prose(6, 30) + shared,
        7: ["a"] * 300, 8: ["a"] * 49, 9: ["a"] * 120 + ["b"], 10: repeated, 11: repeated[5:90], 12: long[100:170] + prose(7, 20) + long[20:90],
        13: [], 14: prose(8, 30), 15: long, 16: prose(9, 40) + long[350:] + shared[:45],
    }
    rows = [(i, " ".join(words)) for i, words in texts.items()]
    return rows + [(20, None), (21, "\t\n" + "\n\n".join(shared) + "  　 end"), (21, " ".join(prose(10, 70))), (22, " ".join(prose(10, 70))), (22, " ".join(prose(10, 70))), (None, " ".join(long))]


def restated(rows):
    split = [(i, re.findall("[^\x20\x09-\x0d]+", text or "")) for i, text in rows]
    first: dict = {}
    for i, words in split:
        for at in range(len(words) - 49 if i is not None else 0):
            window = tuple(words[at : at + 50])
            first[window] = min(i, first.get(window, i))
    for i, words in split:
        gone = {at + k for at in range(len(words) - 49 if i is not None else 0) if first[tuple(words[at : at + 50])] < i for k in range(50)}
        yield i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("shard_words", [passages.SHARD_WORDS, 150])
def test_removes_what_a_comparison_of_all_windows_finds(spark, shard_words):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({c: F.lit("extra") for c in ("window", "covered", "n_words")}).repartition(4)
    found = passages.without_repeated_passages(docs, shard_words=shard_words).collect()
    assert sorted(map(tuple, found), key=str) == sorted(restated(rows), key=str)


def test_empty_table_gives_no_rows(spark):
    assert passages.without_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_small_automata_read_the_documents_no_more_often(spark):
    docs = spark.createDataFrame(corpus(), "doc_id bigint, text string")
    context, jobs = spark.sparkContext, []
    for shard_words in (passages.SHARD_WORDS, 150):
        context.setJobGroup(f"passages-{shard_words}", "")
        passages.without_repeated_passages(docs, shard_words=shard_words).collect()
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"passages-{shard_words}")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0
