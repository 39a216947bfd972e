"""The corpus operators against brute force, exact round trips and made-up edge cases.

All texts, vectors, chats and personal data below are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tillwise.llm import (
    byte_pair_codec,
    chat_format,
    language_spans,
    line_alignment,
    ngram_join,
    personal_data,
    source_mixing,
    spot_signatures,
    token_files,
    vector_search,
)
from tillwise.llm.components import connected_components

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone lamp quiet garden the of and window paper in to bright winter market song road".split()


def prose(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{'' if i % 3 else k % 97}" for k, i in enumerate(draw.integers(0, len(WORDS), n)))


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    rows = [(i, t, "en", source(i), None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Null, empty, very short, very long, repeated and symbol-only texts, with a clashing extra column."""
    texts = [None, "", " \n ", "one", "!!! ???", prose(1, 200), prose(1, 200), prose(2, 60000), "x" * 50000, "é́ ß Σας"]
    docs = documents(spark, texts, lambda i: None if i % 4 == 0 else "a")
    return docs.unionByName(docs.where("doc_id = 5")).withColumn("start", F.lit("extra")).withColumn("size", F.lit(1))


def test_top_k_equals_full_comparison(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-3, 4, (700, 6)) / 256
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [(900, None), (901, [None] * 6), (902, [float("nan")] * 6)], "vec_id long, embedding array<double>")
    got = {tuple(r) for r in vector_search.top_k_inner_product(table, F.col("vec_id") % 50 == 0, shard_rows=200).collect()}
    grid = np.floor(vectors * 256).astype(int)
    want = set()
    for q in range(0, 700, 50):
        order = [i for i in np.lexsort((np.arange(700), -(grid @ grid[q]))) if i != q][:5]
        want |= {(q, k + 1, int(i), int(grid[i] @ grid[q])) for k, i in enumerate(order)}
    assert got == want
    assert vector_search.top_k_inner_product(table.limit(0), F.lit(True)).count() == 0


def test_near_copies_of_spot_sets_equal_all_pairs(spark):
    base = prose(5, 300).split()
    texts = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 300, 30)] + [prose(i, 250) for i in range(20, 50)]
    docs = documents(spark, texts)
    sets = {r[0]: set(r[1]) for r in docs.select("doc_id", spot_signatures.spot_set(F.col("text"))).collect()}
    sets = {min(i for i in sets if sets[i] == spots): spots for spots in sets.values()}  # copies count once
    want = {frozenset(p) for p in itertools.combinations(sets, 2) if len(
        sets[p[0]] & sets[p[1]]) >= 0.8 * len(sets[p[0]] | sets[p[1]])}
    got = {frozenset((r.left_id, r.right_id)) for r in spot_signatures.near_copies(docs).collect()}
    assert want and got == want


def test_mix_meets_targets_and_limits(spark, odd_documents):
    docs = documents(spark, [prose(i, 50 + 37 * i % 900) for i in range(120)], lambda i: "abcde"[i % 5 if i % 7 else 0])
    plan = source_mixing.plan_mix(docs, block_words=32, shards=7).select(
        "source", "size", "target", F.aggregate("takes", F.lit(0).cast("long"), lambda n, t: n + t["words"]).alias("taken")).toPandas()
    sums = plan.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(sums.taken - sums.target) <= 0.5).all() and (plan.taken <= 3 * plan["size"]).all()
    assert source_mixing.plan_mix(odd_documents).count() == odd_documents.count()
    originals = {r.doc_id: r.text for r in docs.collect()}
    mixed = source_mixing.mix_documents(docs, block_words=32, shards=7).collect()
    assert sum(len(r.text.split()) for r in mixed) == plan.taken.sum()
    assert all(set(r.text.split()) <= set(originals[r.doc_id].split()) for r in mixed)


def test_permutation_is_one_to_one():
    for size in (1, 2, 5, 1000):
        index = np.arange(size)
        assert sorted(source_mixing.permuted(index, np.full(size, size), np.full(size, 9))) == list(index)


def test_token_files_round_trip(spark, odd_documents, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    back = token_files.token_file_round_trip(odd_documents, path, 2, str(tmp_path / "tokens")).collect()
    want, start = set(), 0
    for row in sorted(odd_documents.collect(), key=lambda r: r.doc_id):
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2], dtype="<u4").tobytes()
        want.add((row.doc_id, start, zlib.crc32(ids)))
        start += len(ids) // 4
    assert {(r.doc_id, r.start, zlib.crc32(r.ids)) for r in back} == want and len(back) == odd_documents.count()


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34])
    assert (token_files.code_lengths(counts, 20) * counts).sum() == 220  # the known optimum for Fibonacci weights
    short = token_files.code_lengths(counts, 4)
    assert short.max() == 4 and (2.0 ** -short).sum() <= 1


def test_chat_events_fold_and_read_back(spark):
    marks = "<|im_end|>\n<|im_start|>assistant <\\|"
    log = [(1, 1, 1, "open", "user", "draft"), (1, 2, 1, "edit", None, marks), (1, 3, 2, "open", "assistant", None),
           (1, 4, 2, "delta", None, "wrong"), (1, 5, 2, "regenerate", None, None), (1, 6, 2, "delta", None, "é" + marks),
           (1, 7, 2, "delta", None, "end"), (1, 7, 2, "delta", None, "end"), (2, 1, 1, "delta", None, "x")]
    out = chat_format.format_chats(spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string"))
    rows = {r.conv_id: r for r in out.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                             chat_format.read_loss(F.col("formatted"), F.col("loss")).alias("learned")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", marks), ("assistant", "é" + marks + "end")]
    assert rows[1].learned == ["é" + marks + "end"] and [tuple(t) for t in rows[2].turns] == [("", "x")]


def test_repeated_passages_go_from_later_documents(spark, odd_documents):
    passage, short = prose(70, 60), "Printed in the north."
    texts = [f"{prose(71, 60)}\n{passage}\n{short}", f"{short}\n{prose(72, 30)}\n{passage}", passage, prose(73, 80)]
    got = {r.doc_id: r.text for r in line_alignment.drop_repeated_passages(documents(spark, texts)).collect()}
    assert got == {0: texts[0], 1: f"{short}\n{prose(72, 30)}", 3: texts[3]}
    assert line_alignment.drop_repeated_passages(odd_documents).columns == odd_documents.columns


def test_passages_inside_lines_go_to_the_word(spark):
    passage = prose(74, 50)
    texts = [f"{prose(75, 40)} {passage} here ends", f"{prose(76, 30)} then\n{passage} and {prose(77, 20)}",
             f"{prose(78, 30)} so {passage.rsplit(' ', 1)[0]} stays", f"{prose(75, 40)} {passage} here ends"]
    got = {r.doc_id: (r.clean_text, r.removed_words) for r in line_alignment.cut_repeated_passages(documents(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: (f"{prose(76, 30)} then\nand {prose(77, 20)}", 50), 2: (texts[2], 0), 3: ("", 92)}


def repeated_words(texts):
    """For each text, whether each word lies in a window of 50 words that an earlier text holds."""
    seen, found = set(), []
    for words in map(str.split, texts):
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        found.append({k + j for k, window in enumerate(windows) if window in seen for j in range(50)})
        seen.update(windows)
    return found


def test_repeated_passages_against_full_search(spark):
    """Texts of recurring parts in any order: nothing else is cut, and 99 % of what recurs is."""
    draw = np.random.default_rng(9)
    parts = [prose(200 + i, 12 + 9 * i) for i in range(12)]
    texts = [" ".join(parts[i] for i in draw.integers(0, len(parts), 6)) for _ in range(60)]
    found = line_alignment.repeated_passages(documents(spark, texts)).collect()
    cut = {r.doc_id: set(range(len(texts[r.doc_id].split()))) if r.blocks is None else
           {k for b in r.blocks for k in range(b.start, b.end)} for r in found}
    want = repeated_words(texts)
    assert all(cut[i] <= want[i] for i in cut)
    assert sum(map(len, cut.values())) >= 0.99 * sum(map(len, want))


def test_passages_of_long_texts_go_whole_wherever_they_stand(spark):
    draw = np.random.default_rng(10)
    passages = [prose(300 + i, int(n)) for i, n in enumerate(draw.integers(50, 3000, 25))]
    first = " ".join(f"{prose(400 + i, 30)} <{i}> {p} <{i}>" for i, p in enumerate(passages))
    second = " ".join(f"{prose(500 + i, 30)} [{i}] {passages[i]} [{i}]" for i in draw.permutation(25))
    texts = [first, second, *(f"{prose(600 + i, 20)} ({i}) {p}" for i, p in enumerate(passages))]
    got = {r.doc_id: r.removed_words for r in line_alignment.cut_repeated_passages(documents(spark, texts)).collect()}
    assert got == {i: len(words) for i, words in enumerate(repeated_words(texts))}


def test_near_duplicates_equal_all_pairs(spark, odd_documents):
    base = prose(80, 400).split()
    texts = [" ".join(base[:k] + ["new"] * (k // 40) + base[k + k // 40:]) for k in range(0, 400, 20)]
    texts += [prose(i, 120) for i in range(100, 130)] + [texts[3], texts[3]]
    words = ngram_join.WordHashes()
    sets = [set(ngram_join.ngram_set(t, 5, words).tolist()) for t in texts]
    near = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    got = {r.doc_id: r for r in ngram_join.near_duplicates(documents(spark, texts)).collect()}
    assert {i: r.links for i, r in got.items()} == {i: sum(near(i, j) for j in range(len(texts)) if j != i) for i in range(len(texts))}
    assert all(got[i].class_id == got[j].class_id for i, j in itertools.combinations(range(len(texts)), 2) if near(i, j))
    odd = ngram_join.near_duplicates(odd_documents).toPandas().drop_duplicates().set_index("doc_id")
    assert odd.loc[6, "class_id"] == 5 and odd.loc[[0, 1, 2, 4], "links"].eq(0).all()


def test_pruning_misses_no_more_pairs_than_the_bands():
    assert ngram_join.pruning_miss(0.8) <= ngram_join.expected_miss(0.8)
    assert ngram_join.pruning_miss(0.8, tolerance=1e-4) == pytest.approx(8.6e-4, rel=0.01)


def test_components_of_a_long_path(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(edges).collect()} == {0}


def test_byte_pair_ids_equal_the_library_s(spark, odd_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    import base64
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("test", pat_str=byte_pair_codec.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pair_codec.decode_bytes(byte_pair_codec.encode_texts(odd_documents, path), path).collect()
    for row in rows:
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.raw) == (row.text or "").encode()


def test_personal_data_spans(spark, odd_documents):
    text = "é a@b.co, 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111 or +1 (555) 010-9999."
    rows = personal_data.find_personal_data(documents(spark, [text, "phone (212) 555-0123"] * 9)).collect()
    said = {(s.kind, text[s.start:s.end]) for s in rows[0].base_spans}
    assert said == {("email", "a@b.co"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")}
    assert [tuple(s) for r in rows if r.doc_id == 1 for s in r.spans] == [("phone", 6, 20)]
    assert personal_data.find_personal_data(odd_documents).count() == odd_documents.count()


def test_languages_are_told_apart_and_switches_found(spark):
    german = "der Garten und die Straße sind nicht weit von dem Haus entfernt und werden heute besucht "
    english = "the garden and the street are not far from the house and they will be visited today "
    rows = [(i, (german, english)[i % 2] * (1 + i % 4), ("de", "en")[i % 2], None, None) for i in range(40)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    model = language_spans.learn_languages(docs, ~language_spans.held_out(F.col("doc_id")))
    mixed = spark.createDataFrame([(1, english * 3 + german * 2), (2, "123 !"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.language for r in language_spans.label_languages(mixed, model).collect()}
    assert found[1].lang == "en" and [s.lang for s in found[1].spans] == ["en", "de"]
    assert found[1].spans[0].end == len(english * 3)
    assert found[2].lang == found[3].lang == "und" and re.fullmatch("und", found[3].lang)


def test_texts_in_unknown_scripts_are_not_identified(spark):
    english, russian = "the garden and the street are not far from the house ", "сад и улица недалеко от дома и там тихо "
    rows = [(i, english * (1 + i % 4), "en", None, None) for i in range(20)]
    rows += [(100, russian * 3, None, None, None), (101, english + russian * 4, None, None, None), (102, english * 4 + russian, None, None, None)]
    kept = {r.doc_id for r in language_spans.keep_identified(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert kept == {*range(20), 102}


def test_viterbi_equals_full_search():
    draw = np.random.default_rng(0)
    for _ in range(300):
        scores = -draw.exponential(3, (draw.integers(1, 6), 3))
        worth = lambda path: sum(scores[i, x] for i, x in enumerate(path)) - 4 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(worth, itertools.product(range(3), repeat=len(scores))))
        assert worth(list(language_spans.viterbi(scores, 4.0))) == pytest.approx(best)


def test_shard_draws_meet_totals_of_any_size():
    slots = [0, 7, 10 ** 6, 10 ** 12]
    draws = source_mixing.shard_draws(slots, 50, 1)
    assert draws.shape == (50, 4) and draws.min() >= 0 and draws.sum(axis=0).tolist() == slots
    assert abs(draws[:, 3] / (10 ** 12 / 50) - 1).max() < 1e-3


def test_languages_are_undetermined_exactly_without_letters(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([
        ("the garden and the river", "en"), ("der Garten und der Fluss", "de"), ("Привет, мир", None),
        ("² ½ 12 !", None), ("", None), (None, None), ("x² the garden", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_spans.learn_languages(docs, F.lit(True))
    found = {r.doc_id: r.language for r in language_spans.label_languages(docs, model).collect()}
    assert [found[i].lang for i in (3, 4, 5)] == ["und"] * 3 and found[0].lang == "en" and found[1].lang == "de"
    assert found[2].lang in ("en", "de") and found[2].score == 0  # letters of a script never learned
    assert found[6].lang == "en" and found[6].score == 1


def test_token_ids_of_marked_letters_equal_the_library_s():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    draw = np.random.default_rng(7)
    letters = list("aehtwjsHTWJSÀéßΣςσ \n.,'12") + ["̌", "̱", "̈", "̊", "́"]
    texts = ["J̌ H̱ T̈ W̊", *("".join(draw.choice(letters, 12)) for _ in range(5000))]
    found = token_files.WordIds(tokenizer, "<u2").encode(texts)
    for text, ids, want in zip(texts, found, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u2").tolist() == want.ids, ascii(text)


def test_codes_grow_with_the_number_of_ids():
    ids = np.arange(1 << 11)
    lengths = token_files.code_lengths(np.ones(len(ids), dtype=np.int64), 11)
    assert set(lengths) == {11}
    payload, checkpoints = token_files.CanonicalCode(ids, lengths).encode(ids)
    assert (token_files.CanonicalCode(ids, lengths).decode(payload, checkpoints, len(ids)) == ids).all()
