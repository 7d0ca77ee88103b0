"""The corpus operators on small tables made up for these tests, against plain restatements of what they promise."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import bpe, fingerprints, line_dedup, near_duplicates, packing, quality, secrets, token_counts, token_files, toxicity
from panelcast.session import stable

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
VOCABULARIES = os.environ["TOKENIZER_DIR"]
BYTES = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
WORDS = os.path.join(VOCABULARIES, "word_bpe_49k.json")
PIECES = os.path.join(VOCABULARIES, "piece_bpe_32k.model")


def prose(seed: int, words: int) -> str:
    """Invented text with lines of about 30 words."""
    pick = random.Random(seed)
    text = ["".join(pick.choice(["ta", "re", "mon", "li", "sé", "ver"]) for _ in range(pick.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(text[i : i + 30]) + "." for i in range(0, words, 30))


TEXTS = [
    (1, prose(1, 200)),
    (2, prose(1, 200)),  # an exact copy
    (3, prose(1, 200).replace("mon", "mono", 1)),  # a near copy
    (4, prose(2, 9_000)),  # longer than a sequence
    (5, None),
    (6, ""),
    (7, " \n \t\n"),
    (8, "<|endoftext|> and <|startoftext|>  twice   \n日本語 ▁ ✓"),
    (9, "a"),
    (9, "a"),  # a repeated row
    (None, prose(3, 50)),
    (12, "x" * 3_000),
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    rows = [(i, text, None, "made up", None) for i, text in TEXTS]
    # Extra columns with the names of results must not disturb anything.
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("extra") for c in ("score", "kept", "document", "row", "ids", "start", "found", "repeated")})
    frame.repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id = -1")


def by_id(frame, *columns):
    return sorted((tuple(row) for row in frame.select("doc_id", *columns).collect()), key=lambda r: (r[0] is not None, r[0] or 0, str(r[1:])))


def library_ids(path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return {text: tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in TEXTS}


def test_packing_places_every_id_once_without_padding(docs, empty):
    pieces = packing.pack_documents(docs, WORDS).collect()
    expected = sorted(np.array([*ids, 2], "<u4").tobytes() for ids in (library_ids(WORDS)[text] for _, text in TEXTS))
    whole: dict = {}
    sequences: dict = {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        if p.length == p.doc_tokens:
            whole.setdefault("whole", []).append(bytes(p.ids))
        else:
            whole.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, bytes(p.ids)))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 4096 and at & (at - 1) == 0
    assert sum(p.length for p in pieces) == sum(len(ids) // 4 for ids in expected)
    joined = [*whole.pop("whole", [])]
    for (doc_id, _), parts in whole.items():
        if doc_id != 9 and [start for start, _ in parts].count(0) == 1:
            joined.append(b"".join(ids for _, ids in sorted(parts)))
    assert set(joined) <= set(expected)
    assert packing.pack_documents(empty, WORDS).count() == 0


def test_packing_balances_cost():
    lengths = [random.Random(3).randint(1, 2_000) for _ in range(2_000)]
    pieces = packing.deal_out(lengths)
    cost: dict = {}
    for _, _, length, sequence, _ in pieces:
        cost[sequence] = cost.get(sequence, 0) + packing.attention_cost(length)
    full = [c for s, c in cost.items() if sum(p[2] for p in pieces if p[3] == s) == 4096]
    assert max(full) < 1.15 * np.mean(full)


def test_token_counts_match_the_library(docs, empty):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=PIECES)
    expected = [(i, len((t or "").encode()), len(processor.encode(t or ""))) for i, t in TEXTS]
    found = by_id(token_counts.count_tokens(docs, PIECES), "n_bytes", "n_tokens")
    assert found == sorted(expected, key=lambda r: (r[0] is not None, r[0] or 0, str(r[1:])))
    assert token_counts.count_tokens(empty, PIECES).count() == 0


def test_prefix_encoding_matches_the_library(docs, empty):
    expected = library_ids(BYTES)
    for row in bpe.encode_and_decode(docs, BYTES).collect():
        assert list(np.frombuffer(row.ids, "<u4")) in [expected[t] for i, t in TEXTS if i == row.doc_id]
        assert row.decoded in [t or "" for i, t in TEXTS if i == row.doc_id]
    assert bpe.encode_and_decode(empty, BYTES).count() == 0


def test_token_store_returns_what_was_written(spark, docs, empty, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "store"), BYTES)
    rows = token_files.read_token_files(spark, str(tmp_path / "store")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted([i for i, _ in TEXTS], key=lambda i: (i is not None, i or 0))
    start = 0
    for row in rows:
        assert row.start == start and len(row.ids) == 4 * row.n_tokens
        start += row.n_tokens
    assert {bytes(r.ids) for r in rows} == {np.array([*ids, 2], "<u4").tobytes() for ids in library_ids(BYTES).values()}
    single = token_files.read_token_files(spark, str(tmp_path / "store"), [4]).collect()
    assert single == [r for r in rows if r.doc_id == 4]
    token_files.write_token_files(empty, str(tmp_path / "none"), BYTES)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_dictionary_sample_does_not_grow_with_the_tasks(spark, monkeypatch):
    """Of 3,000 rows in 30 tasks, a third of them equal, only about the sample reaches the encoder."""
    frame = spark.range(3_000, numPartitions=30).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"))
    frame = frame.withColumn("text", F.concat(F.lit("made up text "), F.coalesce("doc_id", F.lit(0))))
    seen = []
    monkeypatch.setattr(token_files, "_encoded", lambda encoder, text, *_: seen.append(text) or b"abcd")
    token_files.train_dictionary(frame, token_files.file_bytes(BYTES), sample=50)
    assert 25 <= len(seen) == len(set(seen)) <= 50


def test_fingerprints_follow_passages(docs, empty):
    rows = fingerprints.fingerprint_edits(docs).collect()
    assert len(rows) == len(TEXTS)
    ordered = sorted(TEXTS, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or ""))
    following = {i: (ordered[(k + 1) % len(ordered)][1] or "") for k, (i, _) in enumerate(ordered)}
    for row in rows:
        text = next(t or "" for i, t in TEXTS if i == row.doc_id)
        n = len(text) // 4
        if row.doc_id != 9:
            assert row.edited == text[: len(text) - n] + following[row.doc_id][:n]
        assert row.n_chars == len(text) and 0 <= row.near_edited <= 1
    anchors = {r.doc_id: r.anchors for r in rows}
    assert anchors[1] == anchors[2] != anchors[3]
    assert {r.doc_id: r.near_next for r in rows}[2] > 0.9
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_secrets_need_their_other_parts(spark):
    # These credentials are made up for the test.
    key = "Ab1" + "xY9z" * 9
    texts = [
        f"user = alice then {key} at https://db.example.org/x",
        f"only {key} here",
        "TOKEN: 'abcdef1' token=short AKIA" + "B" * 16 + " " + "0123456789abcdef" * 2,
        None,
        "",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in secrets.scan(frame).select("document.*", secrets.span_string(F.col("found")).alias("spans"), secrets.redact(F.col("document.text"), F.col("found")).alias("clean")).collect()}
    assert [s.split(":")[0] for s in rows[0].spans.split(",")] == ["identifier", "key", "endpoint"]
    assert key not in rows[0].clean and rows[1].spans == "" and rows[1].clean == texts[1]
    assert [texts[2][int(a) : int(b)] for _, a, b in (s.split(":") for s in rows[2].spans.split(","))] == ["TOKEN: 'abcdef1", "AKIA" + "B" * 16, "0123456789abcdef" * 2]
    assert rows[3].clean is None and rows[4].spans == ""
    assert secrets.scan(frame.where("doc_id < 0")).count() == 0


def test_repeated_words_against_brute_force():
    pick = random.Random(5)
    for _ in range(300):
        words = [pick.choice("ab") for _ in range(pick.randint(0, 25))]
        runs = [tuple(words[i : i + 4]) for i in range(len(words) - 3)]
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(4)}
        assert quality.repeated_words(words, 4) == len(covered)


def test_quality_judges_lines_before_documents(docs, empty):
    good = prose(6, 120)
    noisy = good + "\nHome | News | Shop | About | Contact\nAll rights reserved."
    text, *_, failed, kept = quality.judge(noisy)
    assert text == good and kept and not failed
    assert not quality.judge("\n".join("BUY!! NOW!! CHEAP!! OFFER!! TODAY!! " + str(i) for i in range(9)))[-1]
    assert quality.clean(docs).count() == len(TEXTS) and quality.clean(empty).count() == 0


def test_toxicity_learns_without_negative_labels(spark):
    # "grobian" stands for an insult in these made-up texts.
    texts = [(i, prose(100 + i, 40) + (" grobian" if i % 5 == 0 else "")) for i in range(600)] + [(600, None), (601, "")]
    frame = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = frame.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    classifier = toxicity.train(frame, labels)
    scores = {r.doc_id: r.score for r in toxicity.score(frame, classifier).collect()}
    unseen = [(scores[i], i % 5 == 0) for i in range(300, 600)]
    assert np.mean([(s >= 0.5) == toxic for s, toxic in unseen]) > 0.97
    assert scores[600] == scores[601] < 0.5
    nothing = toxicity.train(frame.where("doc_id < 0"), labels)
    assert max(r.score for r in toxicity.score(frame, nothing).collect()) < 1e-9


def five_word_runs(text: str) -> frozenset:
    words = text.split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def test_near_duplicates_form_classes(docs, empty):
    rows = near_duplicates.near_duplicates(docs).collect()
    classes = {r.doc_id: r.class_id for r in rows}
    assert len(rows) == len(TEXTS) and classes[1] == classes[2] == classes[3] == 1 and classes[4] == 4
    assert sum(r.kept for r in rows if r.doc_id == 9) == 1 and classes[5] == classes[6] == 5
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_edits_of_one_original_stay_together(spark, tmp_path):
    """60 versions that are alike through their original, though often not with each other."""
    original = prose(7, 200).split()
    pick = random.Random(8)
    texts = [" ".join(original)]
    for i in range(60):
        words = list(original)
        for at in pick.sample(range(200), 4):
            words[at] = f"edit{i}x{at}"
        texts.append(" ".join(words))
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(str(tmp_path / "d"))
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark.read.parquet(str(tmp_path / "d"))).collect()}
    alike = [i for i, t in enumerate(texts) if len(five_word_runs(t) & five_word_runs(texts[0])) >= 0.8 * len(five_word_runs(t) | five_word_runs(texts[0]))]
    assert len(alike) > 30 and {classes[i] for i in alike} == {0}


def test_near_copies_are_found_among_pages_of_one_template(spark, tmp_path):
    """Of 300 invented pages that share 170 of 200 words, only each page and its own edited copy are alike."""
    template = prose(9, 170).split()
    texts = []
    for i in range(150):
        own = [f"page{i}word{k}" for k in range(30)]
        texts += [" ".join(template + own), " ".join(template + own[:12] + [f"edit{i}n{k}" for k in range(18)])]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(str(tmp_path / "d"))
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark.read.parquet(str(tmp_path / "d"))).collect()}
    assert classes == {i: i - i % 2 for i in range(300)}


def longest_common(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_alignment_against_the_full_table():
    pick = random.Random(11)
    for _ in range(400):
        a = [pick.randrange(12) for _ in range(pick.randint(1, 90))]
        b = [pick.randrange(12) if pick.random() < 0.1 else x for x in a if pick.random() > 0.05] or [1]
        b[pick.randrange(len(b)) : 0] = [pick.randrange(12) for _ in range(pick.randint(0, 4))]
        shared = longest_common(a, b)
        words = [np.array(x, np.uint64) for x in (a, b)]
        assert near_duplicates.aligned_words(*words, 200) == shared
        with np.errstate(over="ignore"):
            assert near_duplicates.alike(*words) == (shared >= 0.8 * (len(a) + len(b) - shared))


def test_long_texts_align_across_bands():
    """Words inserted near the start put all later ones hundreds of places off the diagonal."""
    a = np.random.default_rng(1).integers(0, 1 << 62, 30_000, np.uint64)
    with np.errstate(over="ignore"):
        assert near_duplicates.alike(a, np.concatenate([a[:9], a[:900] + np.uint64(1), a[9:]]))
        assert near_duplicates.alike(np.concatenate([a[:9], a[:900] + np.uint64(1), a[9:]]), a)
        assert not near_duplicates.alike(a, np.concatenate([a[15_000:], a[:15_000]]))


def test_copies_with_one_word_in_twenty_changed_are_found(spark, tmp_path):
    """200 invented texts of 100 to 400 words, each with an edited copy."""
    pick, texts = random.Random(12), []
    for i in range(200):
        words = prose(1_000 + i, pick.randint(100, 400)).split()
        edited = list(words)
        for at in pick.sample(range(len(words)), len(words) // 20):
            edited[at] = f"edit{at}"
        texts += [" ".join(words), " ".join(edited)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(str(tmp_path / "d"))
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark.read.parquet(str(tmp_path / "d"))).collect()}
    assert all(c in (i, i - i % 2) for i, c in classes.items())
    assert sum(classes[i] == i - 1 for i in range(1, 400, 2)) >= 196


def test_rows_keep_their_identity_however_a_table_is_split(spark, tmp_path, monkeypatch):
    """Every step reads the table in other tasks, as it may after the loss of executors."""
    texts = [(i, prose(2_000 + i // 2, 60)) for i in range(40)] + [(7, prose(2_003, 60)), (50, "one line of six whole words"), (50, "one line of six whole words")]
    spark.createDataFrame(texts, "doc_id bigint, text string").repartition(9).write.parquet(str(tmp_path / "d"))
    sizes = itertools.cycle(["1k", "128m", "4k", "2k"])

    def split_anew(rows):
        spark.conf.set("spark.sql.files.maxPartitionBytes", next(sizes))
        return stable(rows)

    for module in (near_duplicates, line_dedup):
        monkeypatch.setattr(module, "stable", split_anew)
    monkeypatch.setattr(line_dedup, "small_enough", lambda *_: False)
    try:
        docs = spark.read.parquet(str(tmp_path / "d"))
        kept = near_duplicates.without_near_duplicates(docs).collect()
        assert sorted(r.doc_id for r in kept) == [*range(0, 40, 2), 50]
        lines = [(r["document"]["doc_id"], r["document"]["text"], r.text) for r in line_dedup.without_repeated_lines(docs).collect()]
        assert sorted(i for i, _, left in lines if left) == [*range(0, 40, 2), 50]
        assert len(lines) == len(texts) and all(left in ("", text) for _, text, left in lines)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_later_lines_are_removed(docs, empty):
    rows = {r["document"]["doc_id"]: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert rows[1].text == prose(1, 200) and rows[2].text == ""
    assert {x.first_doc_id for x in rows[2].repeated} == {1} and len(rows[3].repeated) >= 5
    assert rows[5].text is None and rows[4].repeated == []
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_short_lines_repeat_only_equal_lines(spark, tmp_path):
    texts = [(1, "Read more\n\nsee\none two three four\nRead more"), (2, "Read  more\n\nmore Read\nRead\none two three four five\none two three four")]
    spark.createDataFrame(texts, "doc_id bigint, text string").coalesce(1).write.parquet(str(tmp_path / "d"))
    found = {r["document"]["doc_id"]: r.text for r in line_dedup.without_repeated_lines(spark.read.parquet(str(tmp_path / "d"))).collect()}
    assert found == {1: "Read more\n\nsee\none two three four", 2: "\nmore Read\nRead\none two three four five"}


def test_near_copies_are_found_among_lines_of_one_template(spark, tmp_path, monkeypatch):
    """Of 120 invented lines that share 44 of 54 words, only each line and its own edited copy are alike.

    No two of them are in one chunk, so the shared words are not known to be frequent.
    """
    monkeypatch.setattr(line_dedup, "CHUNK", 1)
    template = " ".join(f"shared{k}" for k in range(44))
    own = [[f"line{i}word{k}" for k in range(10)] for i in range(60)]
    texts = [f"{template} {' '.join(words)}" for words in own] + [f"{template} {' '.join(words[:6])} {' '.join(w + 'x' for w in words[6:])}" for words in own]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(str(tmp_path / "d"))
    found = line_dedup.without_repeated_lines(spark.read.parquet(str(tmp_path / "d"))).collect()
    assert {r["document"]["doc_id"]: [x.first_doc_id for x in r.repeated] for r in found} == {i: [i - 60] if i >= 60 else [] for i in range(120)}


def test_pipeline_stages_keep_the_columns(spark, docs, empty):
    for source in (docs, empty):
        frame = source
        for _, stage in corpus_pipeline.STAGES[:-1]:
            frame = stage(spark, frame, "")
            assert frame.columns == docs.columns
            frame = frame.checkpoint()
        packed = corpus_pipeline.STAGES[-1][1](spark, frame, "")
        assert {r.doc_id for r in packed.collect()} <= {i for i, _ in TEXTS}
