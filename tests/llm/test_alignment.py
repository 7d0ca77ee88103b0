"""Token alignment against whole-text encoding and a comparison of all token pairs; texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    (1, "The quick brown fox's tail wasn't long.\n\n  Indented   text\twith tabs \n and an end  \n"),
    (2, "the fox the fox the fox  internationalization antidisestablishmentarianism"),
    (3, None),
    (4, ""),
    (5, " "),
    (6, "日本語のテキスト ✓ naïve façade — “quotes” 1234567 3.14159 <|endoftext|> <s>"),
    (7, "a mark ▁ that stands for a space"),
    (8, "zero\x00byte\x1cunit　wide\xa0hard line"),
    (9, "x" * 3_000 + " aaaaaaaa aaaa aaa"),
    (11, "return x;\r\n  } \r\n\r\nend();\r"),
    (10, "\nnew line first"),
    (10, "\nnew line first"),
    (None, "no id at all"),
    (12, "Ünïcödé — ΑΒΓ δοκιμή проверка слова  слова слова"),
]


def expected(texts):
    """The same results from whole texts, comparing every token with every other."""
    tools = alignment.Aligner(open(FIRST, "rb").read(), open(SECOND, "rb").read())
    whole = Tokenizer.from_file(FIRST)
    whole.encode_special_tokens = True
    rows, counts = [], Counter()
    for doc_id, text in texts:
        raw = (" " + (text or "")).encode()
        sides = []
        for ids, size in ((whole.encode(" " + (text or ""), add_special_tokens=False).ids, tools.bytes_a), (tools.second.encode(text or ""), tools.bytes_b)):
            ends, at = [], 0
            for i in ids:
                ends.append((at, at + len(size[i]), i))
                at = ends[-1][1]
            sides.append(ends if text and b"".join(size[i] for i in ids) == raw else None)
        a, b = sides if None not in sides else ([], [])
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = ";".join(",".join(str(i) for s, e, i in a if lo <= s and e <= hi) + "|" + ",".join(str(i) for s, e, i in b if lo <= s and e <= hi) for lo, hi in zip([0, *cuts], cuts))
        links = [(x, y) for s, e, x in a for t, u, y in b if max(s, t) < min(e, u)]
        counts.update(links)
        rows.append((doc_id, len(a), len(b), len(cuts), links, hashlib.sha256(groups.encode()).hexdigest() if cuts else ""))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(i, a, b, g, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), h) for i, a, b, g, links, h in rows]


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("limit", [1_000_000, 40, 0])
def test_alignment_equals_a_comparison_of_all_pairs(spark, limit):
    docs = spark.createDataFrame(TEXTS, "doc_id bigint, text string").withColumns({c: F.lit("extra") for c in ("pairs", "n_a", "exact")}).repartition(3)
    found, counts = alignment.align_tokenizers(docs, FIRST, SECOND, limit=limit)
    assert ordered(found.collect()) == ordered(expected(TEXTS))
    assert counts.agg(F.sum("count")).first()[0] == found.agg(F.sum("n_links")).first()[0]


def test_empty_table_gives_no_rows(spark):
    found, _ = alignment.align_tokenizers(spark.createDataFrame([], "doc_id bigint, text string"), FIRST, SECOND)
    assert found.count() == 0
