"""Fragment-wise token ids, periodic runs and hard negatives against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import fragment_bpe, hard_negatives, periodic_runs
from skyledger.llm.tokenizing import load_tokenizer, tokenizer_path

PIECES = ["a", "ing", "T", "'", "'s", "'ll", "re", "!", "  ", "\n", "\t", " ", " ", "　", " ", "é", "日", "23",
          "<|endoftext|>", "<|", "|>", "\x00", "\u0085", "😀", "​", "’", "{", "Ġ"]


def test_fragment_ids_equal_the_tokenizer():
    path, pick = tokenizer_path(), random.Random(5)
    texts = [None, "", *("".join(pick.choices(PIECES, k=pick.randint(1, 25))) for _ in range(5_000))]
    ids, offsets = fragment_bpe.encode(pa.array(texts, pa.string()), path)
    decoded = fragment_bpe.decode(ids, offsets, path).to_pylist()
    for k, text in enumerate(texts):
        expected = load_tokenizer(path).encode(text or "", add_special_tokens=False).ids
        assert ids[offsets[k]:offsets[k + 1]].tolist() == expected and decoded[k] == (text or "")


def test_any_ids_decode_as_the_tokenizer_does():
    path = tokenizer_path()
    ids = np.random.default_rng(1).integers(0, 50_257, 4_000).astype(np.uint32)
    texts = fragment_bpe.decode(ids, np.arange(0, 4_001, 8), path).to_pylist()
    assert texts == [load_tokenizer(path).decode(row.tolist(), skip_special_tokens=False) for row in ids.reshape(-1, 8)]


def test_fragment_rows_stay_apart(spark):
    rows = [(1, None, 9), (1, "one two", 8), (1, "one two", 8), (None, "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")  # a column with a clashing name
    path = tokenizer_path()
    back = fragment_bpe.decode_ids(fragment_bpe.encode_texts(docs, path), path).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_tokens) for r in back) == [(0, "x", 1), (1, "", 0), (1, "one two", 2), (1, "one two", 2)]
    assert fragment_bpe.encode_texts(docs.limit(0), path).count() == 0


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - begin + period
            if end > begin and length >= max(6, 4 * period):
                found.setdefault((begin, length), period)
            begin = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("tile", [16, 4096])
def test_runs_equal_brute_force_whatever_the_tiles(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile)
    pick, rows = random.Random(tile), []
    for k in range(300):
        n, p = pick.randint(0, 120), pick.randint(1, 14)
        words = pick.choices("abc", k=n)
        rows.append((k, " \n".join(words[i % p] if n // 4 < i < n * 3 // 4 and k % 2 else words[i] for i in range(n))))
    rows += [(900, " ".join(str(i % 1_700) for i in range(9_000))), (901, "a " * 5_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # The function is sent to other processes by name, so the narrow tiles are solved here.
    batch = pa.RecordBatch.from_pydict({"doc_id": [r[0] for r in rows], "text_key": [0] * len(rows), "text": [r[1] for r in rows]})
    pieces = spark.createDataFrame(pa.Table.from_batches(list(periodic_runs._pieces(iter([batch])))).to_pandas())
    got = {k: [] for k, _ in rows}
    for r in periodic_runs.join_pieces(pieces).collect():
        got[r.doc_id].append((r.start, r.length, r.period))
    texts = {r.doc_id: r for r in periodic_runs.without_repeats(docs).collect()}
    for k, text in rows[:300]:
        words, expected = text.split(), brute_runs(text.split())
        repeated = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert sorted(got[k]) == expected == [tuple(r) for r in texts[k].runs]
        assert texts[k].text == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert got[900] == [(0, 9_000, 1_700)] and got[901] == [(0, 5_000, 1)]


def test_runs_of_odd_rows(spark):
    rows = [(1, None), (1, "z " * 9), (None, "a a a a a a a"), (None, "b  c"), (2, " "), (3, "q " * 5), (4, "d " * 6), (4, "d " * 6)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs long")
    got = sorted((r.doc_id or 0, r.n_words, r.text, len(r.runs)) for r in periodic_runs.without_repeats(docs).collect())
    assert got == [(0, 2, "b c", 0), (0, 7, "a", 1), (1, 0, "", 0), (1, 9, "z", 1), (2, 0, "", 0), (3, 5, "q q q q q", 0),
                   (4, 6, "d", 1), (4, 6, "d", 1)]
    assert periodic_runs.without_repeats(docs.limit(0)).count() == 0


def brute_negatives(rows):
    usable = [(i, label, np.floor(256 * np.array(v, float))) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    ids, labels = np.array([r[0] for r in usable]), np.array([r[1] for r in usable])
    vectors, out = np.stack([r[2] for r in usable]).astype(int), []
    for a in np.flatnonzero(ids % 10 == 0):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            close = [j for j in order if labels[j] != labels[a] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]][:3]
            out += [(ids[a], ids[p], k + 1, ids[j], score[p], score[j]) for k, j in enumerate(close)]
    return sorted(out)


@pytest.mark.parametrize("rows_in_block", [7, 16_384])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, rows_in_block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", rows_in_block)
    random_rows = np.random.default_rng(3)
    centres = random_rows.normal(size=(6, 8)) / 3
    vectors = (centres[np.arange(400) % 6] + random_rows.normal(size=(400, 8)) / 12).round(2).tolist()
    rows = [(k, k % 5, v) for k, v in enumerate(vectors)]
    rows[50:120] = [(k, k % 3, vectors[7]) for k in range(50, 120)]  # many copies of one vector
    rows[130:134] = [(130, None, vectors[1]), (131, 2, None), (132, 2, [None] * 8), (133, 2, [math.inf] * 8)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, block long")
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_negatives(rows)
    assert hard_negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_blocks_out_of_reach_are_not_read(spark):
    """Two far groups: zones of the far block rule it out for positives."""
    block = np.array([1, 2])
    low, high = np.array([[100.0, 0.0], [-120.0, 0.0]]), np.array([[120.0, 5.0], [-100.0, 5.0]])
    anchor = pa.RecordBatch.from_pydict({
        "anchor_id": [1], "label": [0], "vector": [np.array([110, 1], "<i2").tobytes()], "least": [[5000.0]], "most": [[math.inf]]})
    chosen = list(hard_negatives._choose(iter([anchor]), "<i2", 2, 1, block, low, high))
    assert [b for c in chosen for b in c.column("block").to_pylist()] == [1]
