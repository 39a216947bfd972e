"""Language identification of mixed-language text, word by word.

Each word is scored for every language by its letter triples. The script a word
is written in first narrows the languages to those that use it. A Viterbi pass
then labels the words with the likeliest run of languages, where every switch
costs a penalty, so that single odd words do not split a text but a quoted
passage in another language becomes a span of its own.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
#: First code points of blocks of letters and the script they belong to.
SCRIPTS = (
    (0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
    (0xFF21, "latin"), (0xFF66, "kana"), (0xFFA0, "other"), (0x20000, "han"),
)
_SCRIPT_STARTS = [start for start, _ in SCRIPTS]
#: Words whose scores a worker remembers before it starts afresh.
REMEMBERED_WORDS = 200_000


def script_of(word: str) -> str:
    """The script of a word's first letter."""
    at = bisect_right(_SCRIPT_STARTS, ord(word[0])) - 1
    return SCRIPTS[at][1] if at >= 0 else "other"


def letters_in(word: str) -> int:
    """Letters of a word, which may also hold number signs such as ``²``."""
    return len(word) if word.isalpha() else sum(map(str.isalpha, word))


def letter_triples(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + 3] for i in range(len(padded) - 2)]


@dataclass
class LanguageModel:
    """What is known of each language: log-probabilities of letter triples, and its scripts."""

    languages: list[str]
    rows: dict[str, int]
    triples: np.ndarray  # one row for each triple, the last one for triples never seen
    scripts: dict[str, np.ndarray]

    def reads(self, word: str) -> bool:
        """Whether the word has letters, in a script that a learned language uses."""
        return script_of(word) in self.scripts and letters_in(word) > 0

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of lower-case words in every language, each word's best one being 0."""
        row, unseen = self.rows.get, len(self.triples) - 1
        found = [row(triple, unseen) for word in words for triple in letter_triples(word)]
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        scores = np.add.reduceat(self.triples[found], np.cumsum(lengths) - lengths)  # a triple for each letter
        # A word in a script that no learned language uses says nothing.
        anywhere = np.ones(len(self.languages), dtype=bool)
        allowed = np.array([self.scripts.get(script_of(word), anywhere) for word in words])
        scores[~allowed] = -np.inf
        scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -20.0)
        scores[[not self.reads(word) for word in words]] = 0.0
        return scores


def learn_languages(docs: DataFrame, is_training: Column, per_language: int = 2000, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns letter triples and scripts from labelled documents.

    At most about ``per_language`` documents of each language are read, picked
    by a hash of their id; this bounds the model whatever the table's size.
    Rows without a language or text are not used.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                           is_training.alias("use")).where("use and lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, np.zeros((1, 0)), {})
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (
        lang, min(1.0, per_language / sizes[lang]))]), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for text, lang in zip(batch["text"], batch["lang"]):
                for word, n in Counter(WORD.findall(text.lower())).items():
                    found[lang, "script", script_of(word)] += n
                    for triple in letter_triples(word):
                        found[lang, "triple", triple] += n
            yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["lang", "kind", "item", "n"])

    counts = sample.select("text", "lang").mapInPandas(
        count, "lang string, kind string, item string, n long").groupBy("lang", "kind", "item").agg(
        F.sum("n").alias("n")).toPandas()  # bounded by the sample
    table = {kind: part.pivot_table(index="item", columns="lang", values="n", aggfunc="sum", fill_value=0).reindex(
        columns=languages, fill_value=0) for kind, part in counts.groupby("kind")}
    if "triple" not in table:
        return LanguageModel([], {}, np.zeros((1, 0)), {})
    triples = table["triple"].to_numpy(dtype=float)
    totals = triples.sum(axis=0) + 0.5 * (len(triples) + 1)
    known = np.log((triples + 0.5) / totals)
    scripts = table["script"].to_numpy(dtype=float)
    used = scripts / np.maximum(scripts.sum(axis=0), 1) >= 0.01
    return LanguageModel(
        languages, {triple: i for i, triple in enumerate(table["triple"].index)},
        np.vstack([known, np.log(0.5 / totals)]),
        {script: row for script, row in zip(table["script"].index, used) if row.any()})


def viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path, where each switch costs ``penalty``.

    Most texts need no search: every stretch in another language than the best
    single one costs a switch, but for one stretch when the path never uses the
    best language. So that language wins at once when no stretch gains more than
    a penalty over it, and the best start and end of the text together don't either.
    """
    totals = scores.sum(axis=0)
    best = int(totals.argmax())
    gain = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, [best]], axis=0)])
    if (gain - np.minimum.accumulate(gain, axis=0)).max() <= penalty and \
            gain.max() + (gain[-1] - gain).max() <= penalty:
        return np.full(len(scores), best)
    n_languages = scores.shape[1]
    back = np.empty(scores.shape, dtype=np.int16)
    state = [0.0] * n_languages
    own = list(range(n_languages))
    for at, row in enumerate(scores.tolist()):
        top = max(state)
        switch, source = top - penalty, state.index(top)
        back[at] = [i if s >= switch else source for i, s in zip(own, state)]
        state = [max(s, switch) + x for s, x in zip(state, row)]
    path = np.empty(len(scores), dtype=np.int64)
    current = state.index(max(state))
    for at in range(len(scores) - 1, -1, -1):
        path[at] = current
        current = back[at, current]
    return path


class SpanLabeler:
    """Labels texts with a model; remembers the scores of words it has seen."""

    def __init__(self, model: LanguageModel, penalty: float):
        self.model, self.penalty = model, penalty
        self.number: dict[str, int] = {}
        self.scores = np.zeros((1024, len(model.languages)))
        self.letters = np.zeros((1024, 2), dtype=np.int64)  # of each word: all, and those that a language uses

    def _numbers(self, words: list[str]) -> np.ndarray:
        if len(self.number) > REMEMBERED_WORDS:
            self.number.clear()
        new = [word for word in dict.fromkeys(words) if word not in self.number]
        if new:
            at = len(self.number)
            while at + len(new) > len(self.scores):
                self.scores = np.vstack([self.scores, np.zeros_like(self.scores)])
                self.letters = np.vstack([self.letters, np.zeros_like(self.letters)])
            self.scores[at:at + len(new)] = self.model.word_scores(new)
            self.letters[at:at + len(new)] = [(n, n * self.model.reads(word)) for word, n in zip(new, map(letters_in, new))]
            self.number.update(zip(new, range(at, at + len(new))))
        return np.fromiter(map(self.number.__getitem__, words), dtype=np.int64, count=len(words))

    def label(self, text: str) -> tuple[str, float, list[tuple[int, int, str]]]:
        """Main language, its share of the letters, and spans of ``start, end, language``."""
        found = WORD.findall(text.lower())
        if not found or not self.model.languages:
            return UNDETERMINED, 0.0, []
        numbers = self._numbers(found)
        letters, readable = self.letters[numbers].T
        if not letters.any():
            return UNDETERMINED, 0.0, []
        path = viterbi(self.scores[numbers], self.penalty)
        # Letters of a script that no language uses speak for none, but are part of the text.
        weight = np.bincount(path, weights=readable, minlength=len(self.model.languages))
        main = int(weight.argmax())
        starts = np.flatnonzero(np.diff(path, prepend=-1))
        if len(starts) == 1:
            spans = [(0, len(text), self.model.languages[main])]
        else:
            places = [m.start() for m in WORD.finditer(text)]
            if len(places) != len(found):  # lower-casing changed how letters group: place by share
                places = [len(text) * i // len(found) for i in range(len(found))]
            cuts = [0, *[places[i] for i in starts[1:]], len(text)]
            spans = [(a, b, self.model.languages[path[i]]) for a, b, i in zip(cuts, cuts[1:], starts)]
        return self.model.languages[main], float(weight[main] / letters.sum()), spans


def label_languages(docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0,
                    text_col: str = "text", out_col: str = "language") -> DataFrame:
    """``docs`` with a struct ``lang, score, spans`` for every whole text.

    ``lang`` is the language of most letters, ``score`` its share of all letters, and
    ``spans`` lists ``start, end, lang`` over the text. Letters of a script that no
    learned language uses count for no language, so a text of such letters alone gets
    one of the languages with score 0. A text that is null or has no letter is ``und``
    with score 0 and no span, and so is every text when the model has learned no
    language. Other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample

    @F.pandas_udf("lang string, score double, starts array<int>, ends array<int>, langs array<string>")
    def label(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeler = SpanLabeler(shared.value, switch_penalty)
        for batch in texts:
            rows = [labeler.label(text or "") for text in batch]
            yield pd.DataFrame({
                "lang": [r[0] for r in rows], "score": [r[1] for r in rows],
                "starts": [[s[0] for s in r[2]] for r in rows], "ends": [[s[1] for s in r[2]] for r in rows],
                "langs": [[s[2] for s in r[2]] for r in rows]})

    found = docs.withColumn(out_col, label(F.col(text_col).cast("string")))
    return found.withColumn(out_col, F.struct(
        F.col(f"{out_col}.lang").alias("lang"), F.col(f"{out_col}.score").alias("score"),
        F.arrays_zip(F.col(f"{out_col}.starts").alias("start"), F.col(f"{out_col}.ends").alias("end"),
                     F.col(f"{out_col}.langs").alias("lang")).alias("spans")))


def held_out(id_column: Column) -> Column:
    """True for the quarter of ids that is never learned from."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 4 == 2, F.lit(False))


def keep_identified(docs: DataFrame, least_share: float = 0.5) -> DataFrame:
    """The documents whose text has a main language, with their columns as they were.

    Documents without letters, and those in which no language holds
    ``least_share`` of the letters, are left out. Without any labelled document
    there is nothing to judge by, and only those without letters go.
    """
    model = learn_languages(docs, ~held_out(F.col("doc_id")))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = label_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    return judged.where((F.col("language.lang") != UNDETERMINED) & (F.col("language.score") >= least_share)).select("row.*")
