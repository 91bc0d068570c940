"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model over the characters of its
words, which start and end at a boundary mark. All models share sorted arrays of
n-gram hashes with a column of log probabilities per language. The language of
a text is the one with the lowest cross-entropy per character; texts that fit
none as well as known texts of their length do are rejected.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.common import Numbering, batches, find, kept, sums

LETTERS = re.compile(r"[^\W\d_]+")
BOUNDARY = "\x02"
UNKNOWN = "und"
SOME_WORDS = 20_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def runs_of_letters(text: str) -> list[str]:
    """The words of ``text``; signs such as ``½`` or ``²``, which patterns take for letters, belong to none."""
    found = LETTERS.findall(text)
    if all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def gram_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """64-bit hashes of n-grams given as one array of code points per place."""
    h = np.full(len(columns[0]) if columns else 1, len(columns), dtype=np.uint64)
    for column in columns:
        h = (h ^ column.astype(np.uint64)) * FACTOR
        h ^= h >> np.uint64(29)
    return h


def _windows(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the padded words, where each predicted character is, and of which word it is."""
    pad = BOUNDARY * (order - 1)
    codes = np.frombuffer("".join([f"{pad}{w}{BOUNDARY}" for w in words]).encode("utf-32-le"), "<u4")
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    word = np.repeat(np.arange(len(words)), sizes)
    return codes, np.arange(len(word)) + (word + 1) * (order - 1), word


@dataclass
class CharacterModels:
    """Models of several languages; see ``fit_language_models``."""

    languages: list[str]
    order: int
    grams: list[tuple[np.ndarray, np.ndarray]]  # by order from 1: sorted hashes, log2 probabilities
    backoff: list[tuple[np.ndarray, np.ndarray]]  # by order from 1: sorted hashes of contexts, log2 weights
    unseen: np.ndarray
    scale: float = 1.0
    limits: list[float] = field(default_factory=list)  # highest cross-entropy by log2 of the text's length

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log2 probability of each word in each language; some words at a time, which bounds the memory."""
        if not self.languages:
            return np.zeros((len(words), 0))
        if len(words) > SOME_WORDS:
            parts = range(0, len(words), SOME_WORDS)
            return np.concatenate([self.word_scores(words[i : i + SOME_WORDS]) for i in parts])
        codes, at, word = _windows(words, self.order)
        total = np.zeros((len(at), len(self.languages)), dtype=np.float64)
        left = np.arange(len(at))
        for k in range(self.order, 0, -1):
            window = [codes[at[left] - i] for i in range(k - 1, -1, -1)]
            row, known = find(self.grams[k - 1][0], gram_hashes(window))
            total[left[known]] += self.grams[k - 1][1][row[known]]
            left = left[~known]
            if not len(left):
                break
            if k > 1:
                row, known = find(self.backoff[k - 1][0], gram_hashes([w[~known] for w in window[:-1]]))
                total[left[known]] += self.backoff[k - 1][1][row[known]]
        else:
            total[left] += self.unseen
        return sums(total, np.bincount(word, minlength=len(words)))


def _model(languages: list[str], order: int, grams: np.ndarray, counts: np.ndarray) -> CharacterModels:
    """Interpolated Kneser-Ney from n-grams (a row of code points each) and their counts by language."""
    levels = []
    for k in range(order, 0, -1):
        levels.append((grams, counts))
        if k == 1:
            break
        # Lower orders count the distinct characters in front of an n-gram.
        hashes = gram_hashes([grams[:, i] for i in range(1, k)])
        _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
        lower = np.zeros((len(first), len(languages)))
        np.add.at(lower, group, counts > 0)
        grams, counts = grams[first, 1:], lower
    alphabet = len(levels[-1][0]) + 1
    below_hashes, below = np.zeros(1, np.uint64), np.full((1, len(languages)), 1 / alphabet)
    unseen, found, backoff = None, [], []
    for k, (grams, counts) in enumerate(reversed(levels), 1):
        once, twice = (counts == 1).sum(axis=0), (counts == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        contexts = gram_hashes([grams[:, i] for i in range(k - 1)])
        contexts = np.broadcast_to(contexts, len(grams))
        keys, group = np.unique(contexts, return_inverse=True)
        total, kinds = np.zeros((len(keys), len(languages))), np.zeros((len(keys), len(languages)))
        np.add.at(total, group, counts)
        np.add.at(kinds, group, counts > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if k == 1:
            lower = below
            unseen = np.log2(weight[0] / alphabet)
        else:
            lower = below[find(below_hashes, gram_hashes([grams[:, i] for i in range(1, k)]))[0]]
        p = np.maximum(counts - discount, 0) / np.maximum(total[group], 1) + weight[group] * lower
        hashes = gram_hashes([grams[:, i] for i in range(k)])
        by = np.argsort(hashes)
        below_hashes, below = hashes[by], p[by]
        found.append((below_hashes, np.log2(below).astype(np.float32)))
        backoff.append((keys, np.log2(weight).astype(np.float32)))
    return CharacterModels(languages, order, found, backoff, unseen)


class _Reader:
    """Scores texts; each distinct word is scored once per worker until the memo is full."""

    def __init__(self, models: CharacterModels, most: int = 500_000):
        self.models, self.most = models, most
        self._clear()

    def _clear(self) -> None:
        self.memo = Numbering()
        self.known = np.zeros((1024, len(self.models.languages) + 1), dtype=np.float32)

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy of each text in each language, in bits per character, and its number of characters."""
        if len(self.memo) > self.most:
            self._clear()
        tokens = [t.split() for t in texts]
        numbers = self.memo.numbers([w for t in tokens for w in t])
        if new := self.memo.new:
            self.memo.new = []
            runs = [runs_of_letters(w.lower()) for w in new]
            words = [w for r in runs for w in r]
            scores = self.models.word_scores(words) if words else np.zeros((0, len(self.models.languages)))
            lengths = np.fromiter(map(len, words), np.float64, len(words)) + 1
            rows = sums(np.column_stack([scores, lengths]), np.fromiter(map(len, runs), np.int64, len(runs)))
            if len(self.memo) > len(self.known):
                self.known = np.concatenate([self.known, np.zeros((len(self.memo), self.known.shape[1]), np.float32)])
            self.known[len(self.memo) - len(new) : len(self.memo)] = rows
        total = sums(self.known[numbers], np.fromiter(map(len, tokens), np.int64, len(tokens)))
        n = total[:, -1]
        return -total[:, :-1] / np.maximum(n, 1)[:, None], n


def _posterior(entropy: np.ndarray, n: np.ndarray, scale: float) -> np.ndarray:
    """Probability of each language; evidence grows with the root of the text's length."""
    x = -(entropy - entropy.min(axis=1, keepdims=True)) * np.sqrt(n)[:, None] * scale
    return np.exp(x) / np.exp(x).sum(axis=1, keepdims=True)


def _length_class(n: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(n, 1)).astype(int)


#: Labelled documents from which on a language can spare a tenth of them for calibration.
FEW = 50


def fit_language_models(
    labelled: DataFrame, order: int = 5, most_documents: int = 40_000, slack_bits: float = 0.5
) -> CharacterModels:
    """Fit and calibrate the models on ``labelled`` (doc_id, text, lang).

    Each language is fitted on about ``most_documents`` documents, chosen by a
    hash of their id, or on all if there are fewer; this bounds the size of the
    models. A tenth of them is left out of the counts and calibrates the
    confidence and the limits of rejection, which lie ``slack_bits`` above the
    cross-entropy that 99.9 % of those texts keep to. A language of fewer than
    ``FEW`` documents needs all of them for its counts. Rows with a null text or
    language are not used. If no labelled text has a letter, the models know no language.
    """
    usable = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    nothing = CharacterModels([], order, [], [], np.zeros(0))
    if not sizes:
        return nothing
    languages = sorted(sizes)
    place = F.pmod(F.xxhash64(F.coalesce("doc_id", F.length("text")), F.lit(3)), F.lit(1 << 20)) / (1 << 20)
    share: Column = F.lit(1.0)
    for language, n in sizes.items():
        if n > most_documents:
            share = F.when(F.col("lang") == language, most_documents / n).otherwise(share)
    chosen = usable.withColumn("place", place / share).where("place < 1").select("text", "lang", "place")
    common = F.col("lang").isin([language for language, n in sizes.items() if n >= FEW])

    def grams_of(language: str, some: list[str], times: np.ndarray) -> pa.RecordBatch:
        codes, at, word = _windows(some, order)
        window = np.column_stack([codes[at - i] for i in range(order - 1, -1, -1)])
        _, first, group = np.unique(gram_hashes(list(window.T)), return_index=True, return_inverse=True)
        grams = pa.array([g.tobytes().decode("utf-32-le") for g in window[first].astype("<u4")])
        columns = [pa.array([language] * len(first)), grams, pa.array(np.bincount(group, times[word]).astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    def count(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches(rows):
            for text, language in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                words[language].update(text.split())
        for language, tokens in words.items():
            plain = Counter()
            for token, n in tokens.items():
                for word in runs_of_letters(token.lower()):
                    plain[word] += n
            distinct, times = list(plain), np.fromiter(plain.values(), np.float64, len(plain))
            for at in range(0, len(distinct), SOME_WORDS):
                yield grams_of(language, distinct[at : at + SOME_WORDS], times[at : at + SOME_WORDS])

    found = (
        chosen.where(~common | F.expr("place >= 0.1 OR place < 0.0001")).mapInArrow(count, "lang string, gram string, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .groupBy("gram").pivot("lang", languages).agg(F.first("n"))
        .toArrow()
    )
    grams = np.frombuffer("".join(found.column("gram").to_pylist()).encode("utf-32-le"), "<u4").reshape(-1, order)
    counts = np.column_stack([np.nan_to_num(found.column(i + 1).to_numpy().astype(float)) for i in range(len(languages))])
    if not len(grams):
        return nothing
    models = _model(languages, order, grams, counts)

    def calibrate(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(models)
        for batch in batches(rows, 8 << 20):
            entropy, n = reader.read(batch.column("text").to_pylist())
            right = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(n), pa.array(right), pa.array(list(entropy))], ["n", "right", "entropy"]
            )

    held = chosen.where(common & (F.col("place") < 0.1)).mapInArrow(calibrate, "n double, right long, entropy array<double>").toArrow()
    n, right = held.column("n").to_numpy(), held.column("right").to_numpy()
    entropy = np.array(held.column("entropy").to_pylist(), dtype=float).reshape(-1, len(languages))
    n, right, entropy = n[n > 0], right[n > 0], entropy[n > 0]
    if len(n):
        rows = np.arange(len(n))
        losses = {s: -np.log(np.maximum(_posterior(entropy, n, s)[rows, right], 1e-9)).mean() for s in 2.0 ** np.arange(-6, 5)}
        models.scale = min(losses, key=losses.get)
        best, size = entropy.min(axis=1), _length_class(n)
        limit = np.quantile(best, 0.999)
        models.limits = [
            float(max(limit, np.quantile(best[size <= k], 0.999) if (size <= k).any() else np.inf) + slack_bits)
            for k in range(int(size.max()) + 1)
        ]
    return models


def _answers(reader: _Reader, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the language (the one after the last: unknown), confidence and rejection of each text."""
    models = reader.models
    entropy, n = reader.read([t or "" for t in batch.column("text").to_pylist()])
    if not models.languages:
        return np.zeros(len(n), np.int64), np.zeros(len(n)), n == 0
    best = np.where(n > 0, entropy.argmin(axis=1), len(models.languages))
    score = np.where(n > 0, _posterior(entropy, n, models.scale).max(axis=1), 0.0)
    limits = np.array(models.limits or [np.inf])
    limit = limits[np.minimum(_length_class(n), len(limits) - 1)]
    return best, score, (n == 0) | (entropy.min(axis=1) > limit)


def identify_languages(documents: DataFrame, models: CharacterModels) -> DataFrame:
    """Every row of ``documents`` (any columns, with ``text``) and its predicted language.

    Adds ``lang_pred`` (a language of the models, or ``und`` if the text is null
    or has no letter, or if the models know no language), ``score`` (confidence from 0 to 1) and ``rejected`` (no
    letter, or a cross-entropy above the calibrated limit); columns of these
    names are replaced. Equal texts get equal answers.
    """
    rest = documents.drop("lang_pred", "score", "rejected")
    shared = documents.sparkSession.sparkContext.broadcast(models)  # bounded by the fitting sample
    schema = StructType(list(rest.schema.fields)).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")

    def run(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept("languages", dict)  # lets go of what other jobs kept
        reader = _Reader(shared.value)
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for batch in batches(rows, 8 << 20):
            best, score, rejected = _answers(reader, batch)
            new = [pa.array(names[best].tolist(), pa.string()), pa.array(score), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], schema.names)

    return rest.mapInArrow(run, schema)


def in_known_languages(documents: DataFrame, models: CharacterModels) -> DataFrame:
    """The rows of ``documents`` that ``identify_languages`` doesn't reject, with all their columns as they were."""
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def run(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept("languages", dict)
        reader = _Reader(shared.value)
        for batch in batches(rows, 8 << 20):
            yield batch.filter(pa.array(~_answers(reader, batch)[2]))

    return documents.mapInArrow(run, documents.schema)
