"""Language identification for texts that may switch language.

A linear-chain conditional random field labels every word.  A word's features
are its hashed byte trigrams (those at its ends stand for prefix and suffix)
and the hashed word itself; transitions between the languages of neighbouring
words are learned.  Forward-backward gives each word's probabilities, and a
document gets the language with the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.sampling import in_fold, sample_per_class, sampled_texts
from skylag.llm.storage import read_documents
from skylag.llm.text_arrays import IS_LETTER_BYTE, SpanHasher, find_words, text_slices

UNDETERMINED = "und"
# The training sample: so many texts per language, each of at most so many
# characters.
SAMPLE_PER_LANGUAGE = 100
SAMPLE_MAX_CHARS = 20_000
BUCKETS = 1 << 16
# Words per chain in training.  A text to label is one chain of any length; it is
# worked on in blocks of so many words, which pass on what they know.
CHAIN_WORDS = 64
# Training chains are spliced from stretches of this many words of different
# texts, so that switches of language occur in them.
SPLICE_WORDS = 16
PASSES = 25
STEP, DECAY = 0.3, 1e-4
_ASCII_LETTER = IS_LETTER_BYTE.copy()
_ASCII_LETTER[0x80:] = False


@dataclass
class WordFeatures:
    """Features of the words of a run of texts."""

    trigrams: np.ndarray  # bucket per byte
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray  # bucket per word
    rows: np.ndarray  # text of each word


def word_features(data: np.ndarray, offsets: np.ndarray) -> WordFeatures:
    starts, ends, rows = find_words(data, offsets, IS_LETTER_BYTE)
    letters = np.zeros(len(data) + 2, np.uint32)
    letters[1:-1] = np.where(IS_LETTER_BYTE[data], data, 0x20)
    mixed = (letters[:-2] * np.uint32(0x9E3779B1)) ^ (letters[1:-1] * np.uint32(0x85EBCA77)) ^ (letters[2:] * np.uint32(0xC2B2AE3D))
    words = (SpanHasher(data).hashes(starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
    return WordFeatures(((mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS)).astype(np.int64), starts, ends, words, rows)


def chains(rows: np.ndarray, size: int = CHAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(chain, place in it) of each word; a chain never crosses texts."""
    new = np.ones(len(rows), bool)
    new[1:] = rows[1:] != rows[:-1]
    first = np.flatnonzero(new)
    within = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
    return np.cumsum(within % size == 0) - 1, within % size


@dataclass
class LanguageModel:
    languages: list[str]
    trigram_weights: np.ndarray  # buckets x languages
    word_weights: np.ndarray
    transitions: np.ndarray  # from x to

    def emissions(self, x: WordFeatures) -> np.ndarray:
        sums = np.zeros((len(x.trigrams) + 1, len(self.languages)))
        np.cumsum(self.trigram_weights[x.trigrams], axis=0, out=sums[1:], dtype=np.float64)
        return sums[x.ends] - sums[x.starts] + self.word_weights[x.words]

    def _potentials(self, emissions: np.ndarray, chain: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(weight of each label, whether there is a word) by place and chain."""
        shape = (place.max(initial=-1) + 1, chain.max(initial=-1) + 1)
        potential = np.ones((*shape, len(self.languages)))
        potential[place, chain] = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        inside = np.zeros(shape, bool)
        inside[place, chain] = True
        return potential, inside

    def word_labels(self, emissions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Each word's probabilities, given its whole text.  Every block of words is
        first summed up as a matrix; these matrices carry what lies before and
        behind to each block, however long the text is."""
        block, place = chains(rows)
        potential, inside = self._potentials(emissions, block, place)
        step = np.exp(self.transitions)
        through = np.eye(len(self.languages)) * potential[0][:, None, :]
        for t in range(1, len(potential)):
            ahead = (through @ step) * potential[t][:, None, :]
            through = np.where(inside[t][:, None, None], ahead / ahead.sum(axis=(1, 2), keepdims=True), through)
        text = rows[place == 0]
        first = np.searchsorted(text, text)
        number = np.arange(len(text)) - first
        before, behind = np.ones((2, len(text), len(self.languages)))
        by_number = [np.flatnonzero(number == j) for j in range(1, number.max() + 1)]
        for b in by_number:
            known = np.einsum("bi,bij->bj", before[b - 1], through[b - 1]) @ step
            before[b] = known / known.sum(axis=1, keepdims=True)
        for b in reversed(by_number):
            known = np.einsum("bij,bj->bi", through[b], behind[b]) @ step.T
            behind[b - 1] = known / known.sum(axis=1, keepdims=True)
        return self.posteriors(emissions, block, place, before, behind)[0]

    def posteriors(self, emissions: np.ndarray, chain: np.ndarray, place: np.ndarray,
                   before: np.ndarray | float = 1.0, behind: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over all chains at once: each word's probabilities,
        and the expected transitions summed over all chains.  ``before`` and
        ``behind`` say what is known of each chain from outside."""
        k = len(self.languages)
        potential, inside = self._potentials(emissions, chain, place)
        shape = inside.shape
        step = np.exp(self.transitions)
        forward, backward = np.empty_like(potential), np.ones_like(potential) * behind
        for t in range(shape[0]):
            forward[t] = (before if t == 0 else forward[t - 1] @ step) * potential[t]
            forward[t] /= forward[t].sum(axis=1, keepdims=True)
        expected = np.zeros((k, k))
        for t in range(shape[0] - 2, -1, -1):
            ahead = potential[t + 1] * backward[t + 1]
            both = forward[t][:, :, None] * step * ahead[:, None, :]
            expected += (both / both.sum(axis=(1, 2), keepdims=True))[inside[t + 1]].sum(axis=0)
            back = ahead @ step.T
            backward[t] = np.where(inside[t + 1][:, None], back / back.sum(axis=1, keepdims=True), behind)
        found = (forward * backward)[place, chain]
        return found / found.sum(axis=1, keepdims=True), expected


def train(texts: list[str], labels: list[str]) -> LanguageModel:
    """Fit the field by gradient steps on the likelihood of the words' labels; a
    word has the label of its text."""
    languages = sorted(set(labels))
    k = len(languages)
    model = LanguageModel(languages, np.zeros((BUCKETS, k)), np.zeros((BUCKETS, k)), np.zeros((k, k)))
    number = {name: i for i, name in enumerate(languages)}
    numbers = np.array([number[name] for name in labels], np.int64)
    parts = [(word_features(data, offsets), numbers[first:first + len(offsets) - 1])
             for first, data, offsets in text_slices(pa.array(texts, pa.string()))]
    parts = [(x, y[x.rows]) for x, y in parts if len(x.starts)]
    if k < 2 or not parts:
        return model
    rng = np.random.default_rng(11)
    spliced = []
    for x, _ in parts:  # whole stretches in random order, dealt to chains
        stretch, place = chains(x.rows, SPLICE_WORDS)
        order = np.empty(len(place), np.int64)
        order[np.lexsort((place, rng.permutation(stretch.max() + 1)[stretch]))] = np.arange(len(place))
        spliced.append((order // CHAIN_WORDS, order % CHAIN_WORDS))
    weights = (model.trigram_weights, model.word_weights, model.transitions)
    squares = [np.full_like(w, 1e-8) for w in weights]
    total = sum(len(y) for _, y in parts)
    for _ in range(PASSES):
        gradients = [-DECAY * w for w in weights]
        for (x, y), (chain, place) in zip(parts, spliced):
            found, expected = model.posteriors(model.emissions(x), chain, place)
            error = -found
            error[np.arange(len(y)), y] += 1
            error /= total
            of_byte = np.repeat(np.arange(len(y)), x.ends - x.starts)
            buckets = x.trigrams[inside_words(x)]
            for j in range(k):
                gradients[0][:, j] += np.bincount(buckets, error[of_byte, j], BUCKETS)
                gradients[1][:, j] += np.bincount(x.words, error[:, j], BUCKETS)
            ordered = y[np.lexsort((place, chain))]
            follows = np.arange(1, len(y)) % CHAIN_WORDS != 0
            seen = np.bincount((ordered[:-1] * k + ordered[1:])[follows], minlength=k * k).reshape(k, k)
            gradients[2] += (seen - expected) / total
        for w, g, s in zip(weights, gradients, squares):
            s += g * g
            w += STEP * g / np.sqrt(s)
    return model


def inside_words(x: WordFeatures) -> np.ndarray:
    """Which bytes belong to a word."""
    change = np.zeros(len(x.trigrams) + 1, np.int64)
    np.add.at(change, x.starts, 1)
    np.add.at(change, x.ends, -1)
    return np.cumsum(change[:-1]) > 0


def classify(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """(language, share of words) per text; ``und`` and 0 without any letter."""
    names, scores = [], []
    for first, data, offsets in text_slices(column):
        n = len(offsets) - 1
        x = word_features(data, offsets)
        share = np.zeros((n, max(1, len(model.languages))))
        if len(x.starts) and model.languages:
            found = model.word_labels(model.emissions(x), x.rows)
            for j in range(found.shape[1]):
                share[:, j] = np.bincount(x.rows, found[:, j], n)
        words = share.sum(axis=1)
        ascii_letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])
        lettered = ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]]
        for i in np.flatnonzero(~lettered & (words > 0)):
            lettered[i] = any(c.isalpha() for c in column[first + int(i)].as_py())
        known = lettered & (words > 0)
        best = share.argmax(axis=1)
        names += [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, known)]
        scores.append(np.where(known, share[np.arange(n), best] / np.maximum(words, 1e-9), 0.0))
    return names, np.concatenate([np.zeros(0), *scores])


def train_on_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on a bounded sample of ``docs`` (``doc_id, text, lang``)."""
    usable = docs.where(F.col("lang").isNotNull() & F.length("text").between(1, SAMPLE_MAX_CHARS))
    chosen = sample_per_class(usable.select("doc_id", F.col("lang").alias("label")), per_language)
    rows = sampled_texts(usable, chosen)
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` per row of ``docs`` (``doc_id, text``).  Text
    that is null or has no letter is ``und`` with score 0, and so is every text
    if the model has learned no language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = classify(shared.value, batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, "doc_id long, lang_pred string, score double")


def text_stretches(model: LanguageModel, column: pa.Array) -> list[list[tuple[int, int, str, int]]]:
    """``(start, end, language, words)`` of the stretches of each text whose words
    have the same language, in code points."""
    found: list[list[tuple[int, int, str, int]]] = []
    for _, data, offsets in text_slices(column):
        of_slice: list[list[tuple[int, int, str, int]]] = [[] for _ in offsets[1:]]
        x = word_features(data, offsets)
        if len(x.starts) and model.languages:
            label = model.word_labels(model.emissions(x), x.rows).argmax(axis=1)
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            new = np.flatnonzero(np.append(True, (label[1:] != label[:-1]) | (x.rows[1:] != x.rows[:-1])))
            for a, b in zip(new.tolist(), [*new[1:].tolist(), len(label)]):
                origin = points[offsets[x.rows[a]]]
                of_slice[x.rows[a]].append((int(points[x.starts[a]] - origin), int(points[x.ends[b - 1]] - origin), model.languages[label[a]], b - a))
        found += of_slice
    return found


def language_stretches(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id`` and ``stretches``, an array of ``(start, end, language, words)``,
    per row of ``docs`` (``doc_id, text``): where a text switches its language.
    Places are those of the text in lower case.  Text without letters has none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("language", pa.string()), ("words", pa.int64())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("start", "end", "language", "words"), s)) for s in text] for text in text_stretches(shared.value, batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(kind))], ["doc_id", "stretches"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        label, "doc_id long, stretches array<struct<start:long,end:long,language:string,words:long>>")


def in_known_language(docs: DataFrame, model: LanguageModel, min_score: float) -> DataFrame:
    """Rows of ``docs``, all columns, whose text has a language with at least
    ``min_score`` of its words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = classify(shared.value, batch["text"])
            yield batch.filter(pa.array((np.array(names, object) != UNDETERMINED) & (scores >= min_score)))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document.  A quarter of the documents is held out from
    training: those marked ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 4, 2)
    model = train_on_sample(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
