"""Spelling variants, sequence packing and whitening against brute force and NumPy.

All words, texts and vectors below are made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import packing, spelling_variants, token_files, whitening

VOCABULARY = "byte_bpe_50k.json"


# -- spelling variants ---------------------------------------------------------

def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_forms(counts: dict[str, int], times: int) -> set[tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= times * counts[w] else None for w, f in form.items()}
    out = set()
    for w, f in form.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, f, root, counts[w], len(near[w]), counts[f] if f else None))
    return out


@pytest.mark.parametrize("words_per_pass", [1 << 20, 60])
def test_variants_equal_full_comparison(spark, words_per_pass):
    draw = np.random.default_rng(4)
    counts = {"".join(draw.choice(list("abé𝄞"), draw.integers(1, 6))): int(5 ** draw.integers(0, 6)) for _ in range(400)}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").withColumn("root", F.lit("clashing"))
    found = {tuple(r) for r in spelling_variants.group_variants(rows, 5, words_per_pass).collect()}
    assert found == expected_forms(counts, 5)
    assert any(r[1] and r[1] != r[2] for r in found)  # some forms have forms of their own


def test_variants_of_odd_vocabularies(spark):
    rows = spark.createDataFrame([(None, 3), ("", 3), ("lamp", 1), ("lamp", 1), ("lamps", 10)], "word string, n long")
    found = {tuple(r) for r in spelling_variants.group_variants(rows).collect()}
    assert found == {("lamp", "lamps", "lamps", 2, 1, 10), ("lamps", None, "lamps", 10, 1, None)}
    assert spelling_variants.group_variants(rows.limit(0)).count() == 0


# -- packing -------------------------------------------------------------------

def best_fit_alone(lengths: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


@pytest.mark.parametrize("draw_lengths", [
    lambda r: r.integers(1, 257, 1500), lambda r: r.integers(60, 140, 1500),
    lambda r: np.clip(r.lognormal(4, 1, 1500), 1, 256).astype(int), lambda r: np.full(100, 86), lambda r: np.array([256, 1])])
def test_plan_holds_every_length_and_is_no_worse_than_best_fit(draw_lengths):
    lengths = draw_lengths(np.random.default_rng(8)).tolist()
    plan, held = packing.plan_sequences(dict(Counter(lengths)), 256), Counter()
    for one in plan:
        assert one.count > 0 and sum(length * n for length, n in one.parts) == 256 - one.room <= 256
        for length, n in one.parts:
            held[length] += n * one.count
    assert held == Counter(lengths)
    assert sum(one.count for one in plan) <= 1.005 * best_fit_alone(lengths, 256) + 1


def test_packed_pieces_are_gapless_and_hold_the_tokenizer_s_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    draw = np.random.default_rng(2)
    ranges = [(32, 126), (32, 126), (9, 13), (160, 591), (768, 879), (1040, 1100), (8192, 8303), (19968, 20500), (127744, 128000)]
    texts = [None, "", "x" * 70000, "word " * 3000, "<|endoftext|> it's\n\n done"]
    for size in draw.integers(1, 80, 2000):
        texts.append("".join(chr(draw.integers(*ranges[i])) for i in draw.integers(0, len(ranges), size)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("clashing"))
    packed = packing.pack_documents(docs.union(docs.where("doc_id = 3")), path, 0, 512)
    rows = packed.toPandas()
    twice = rows.doc_id == 3
    width = token_files.id_width(path, 0)
    ids = rows[~twice].sort_values("piece").groupby("doc_id").ids.apply(b"".join)
    for doc_id, want in enumerate(tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        if doc_id != 3:
            assert np.frombuffer(ids[doc_id], width).tolist() == want.ids + [0], texts[doc_id]
    assert rows[twice].length.sum() == 2 * len(tokenizer.encode(texts[3]).ids + [0])
    assert (rows.length[rows.piece > 0] == 512).all() and rows.length.max() == 512
    rows = rows.sort_values(["sequence_id", "offset"])
    filled = rows.groupby("sequence_id").length
    assert (filled.cumsum() - rows.length == rows.offset).all() and filled.sum().max() <= 512
    whole = {r.sequence_id: r.ids for r in packing.assemble_sequences(packed).collect()}
    assert whole == rows.groupby("sequence_id").ids.apply(b"".join).to_dict()
    assert packing.pack_documents(docs.limit(0), path, 0).count() == 0


# -- whitening -----------------------------------------------------------------

def test_components_equal_a_direct_decomposition(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(0, draw.uniform(0.2, 3, 24), (400, 24)) @ draw.normal(0, 1, (24, 24))
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 24), (902, [float("nan")] * 24), (903, [float("inf")] * 24), (904, []), (905, [1.0])]
    rows = spark.createDataFrame(table + odd, "vec_id long, v array<double>").withColumn("n", F.lit("clashing"))
    found = whitening.whiten(rows.withColumn("grid", whitening.on_grid("v", 64, 1_000_000)), 10).toPandas().sort_values("vec_id")
    assert found.vec_id.tolist() == list(range(400)) and set(found.n) == {400}
    grid = np.floor(64 * vectors).astype(int) + 1_000_000
    centred = grid - grid.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 400)
    want = centred @ axes[:, :-11:-1] / np.sqrt(values[:-11:-1])
    got = np.array(found.whitened.tolist())
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(found.explained[0], values[:-11:-1] / values.sum(), rtol=1e-9)
    assert found.deviation.tolist() == ((400 * grid - grid.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert found.identity_error.max() < 1e-9


@pytest.mark.parametrize("grid, n_components", [
    ([[1, 2, 3], [2, 4, 6], [3, 6, 9]], 1), ([[4, 4]] * 3, 0), ([[7, 1]], 0),
    ([[1, 0, 0], [-1, 0, 0], [0, 1, 0], [0, -1, 0], [0, 0, 1], [0, 0, -1]], 3)])
def test_whitening_finds_as_many_components_as_there_are(spark, grid, n_components):
    rows = whitening.whiten(spark.createDataFrame(list(enumerate(grid)), "vec_id long, grid array<long>")).toPandas()
    white = np.array(rows.whitened.tolist()).reshape(len(grid), -1)
    assert white.shape[1] == n_components
    assert np.allclose(white.T @ white / len(grid), np.eye(n_components))


def test_whitening_without_vectors_and_with_huge_deviations(spark):
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, grid array<long>")).count() == 0
    far = spark.createDataFrame([(1, [1 << 40, 0]), (2, [0, 0])], "vec_id long, grid array<long>")
    assert [r.deviation for r in whitening.whiten(far).collect()] == [None, None]
