"""Toxicity scores by a convolutional text classifier, trained in numpy.

Each word is the sum of hashed embeddings of the word and of its first letters,
so that inflected forms share what they learn. Filters of several widths slide
over the words, each filter's largest response over the whole text is kept, and
a logistic unit turns these into a score. The embeddings start from how often a
hashed word occurs in toxic and in other texts; the rest starts at random.

What counts as toxic differs by language, so each language has a threshold of
its own, set on labelled texts, most of all on those that the training left out. The language is guessed
from the text's own words: neither ids, labels, sources nor language tags are
inputs of a score. A score of ``CUT`` or more means toxic. A null text is an
empty one, which scores low.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.shared import with_fields
from stratum.llm.words import chunks, split_words

CUT = 0.7
_BUCKETS, _SIZE, _WIDTHS, _FILTERS = 1 << 16, 8, (1, 2, 3), 6
_PREFIXES = (None, 4, 5, 6)
#: What a mistake in another language counts when a language's threshold is set. It decides where a language has few labels.
_ELSEWHERE = 0.2


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's embeddings, and where each text's words begin."""
    words = split_words((t or "").lower() for t in texts)
    columns = [(words.hashes(p) + np.uint64(i * 0x9E3779B9)) % np.uint64(_BUCKETS) for i, p in enumerate(_PREFIXES)]
    return np.stack(columns, 1).astype(np.uint16), words.first


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Classifier:
    embeddings: np.ndarray
    filters: list[np.ndarray]  # per width: (width, embedding, filter)
    biases: list[np.ndarray]
    out: np.ndarray
    bias: float
    speech: np.ndarray  # per bucket and language: log frequency
    thresholds: np.ndarray
    scale: float = 1.0

    def pooled(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's largest filter responses, the words where they begin, and the words' vectors."""
        vectors = self.embeddings[words[:, 0]]
        for column in words.T[1:]:
            vectors += self.embeddings[column]
        texts, full = len(first) - 1, np.flatnonzero(np.diff(first))
        best, where = np.zeros((texts, len(self.out)), np.float32), np.full((texts, len(self.out)), -1)
        ends = np.repeat(first[1:], np.diff(first))
        for n, (weights, bias) in enumerate(zip(self.filters, self.biases, strict=True)):
            width, own = len(weights), slice(n * _FILTERS, (n + 1) * _FILTERS)
            if len(vectors) < width:
                continue
            count = len(vectors) - width + 1
            response = sum(vectors[i : i + count] @ weights[i] for i in range(width)) + bias
            response[np.arange(count) + width > ends[:count]] = 0
            response = np.maximum(np.pad(response, ((0, width - 1), (0, 0))), 0)
            best[full, own] = np.maximum.reduceat(response, first[full])
            if self.training:
                for text in full.tolist():
                    where[text, own] = first[text] + response[first[text] : first[text + 1]].argmax(0)
        return best, where, vectors

    training = False

    def language(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The language whose word frequencies fit a text best."""
        totals = np.vstack([np.zeros(self.speech.shape[1]), np.cumsum(self.speech[words[:, 0]], 0, dtype=np.float64)])
        return np.argmax(totals[first[1:]] - totals[first[:-1]], 1)

    def logits(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.pooled(words, first)[0] @ self.out + self.bias

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1; CUT is the threshold of every language."""
        words, first = features(texts)
        if not len(words):
            return _sigmoid(np.full(len(texts), self.bias - self.thresholds.max()) * self.scale)
        over = self.logits(words, first) - self.thresholds[self.language(words, first)]
        return _sigmoid(over * self.scale + np.log(CUT / (1 - CUT)))


def _odds(words: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Per bucket how much more often it occurs in toxic texts than in others; about zero for rare ones."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    counts = np.zeros((2, _BUCKETS))
    for column in words.T:
        seen = np.unique(text.astype(np.int64) * _BUCKETS + column)
        np.add.at(counts, (toxic[seen // _BUCKETS], seen % _BUCKETS), 1)
    totals = np.bincount(toxic, minlength=2)[:, None]
    rates = (counts + 0.5) / (totals + 1)
    both = counts.sum(0)
    expected = both * totals[1] / totals.sum()
    return np.clip(np.log(rates[1] / rates[0]), -3, 3) * np.clip((np.abs(counts[1] - expected) / np.sqrt(expected + 0.5) - 2) / 4, 0, 1)


def train(texts: list[str | None], toxic: np.ndarray, languages: list[str | None], held: np.ndarray, stands_for: np.ndarray, epochs: int = 8, seed: int = 7) -> Classifier:
    """Fit on the texts that are not ``held``, and set thresholds on all texts, where those held back count most.

    In thresholds a text counts as often as the number of labelled documents that it ``stands_for``.
    """
    random = np.random.default_rng(seed)
    parts = [features(texts[p]) for p in chunks(texts, lambda t: len(t or "") + 1)]
    words = np.concatenate([w for w, _ in parts])
    first = np.append(0, np.cumsum(np.concatenate([np.diff(f) for _, f in parts])))
    names = sorted({x or "" for x in languages})
    language = np.array([names.index(x or "") for x in languages])

    def some(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = first[which + 1] - first[which]
        ends = np.append(0, np.cumsum(sizes))
        return words[np.repeat(first[which] - ends[:-1], sizes) + np.arange(ends[-1])], ends

    speech = np.ones((_BUCKETS, len(names)))
    np.add.at(speech, (words[:, 0], np.repeat(language, np.diff(first))), 1)
    speech = np.log(speech / speech.sum(0)).astype(np.float32)

    rows = np.flatnonzero(~held)
    embeddings = random.normal(0, 0.02, (_BUCKETS, _SIZE)).astype(np.float32)
    embeddings[:, 0] = _odds(*some(rows), toxic[rows]) / 2
    filters = [random.normal(0, 0.2, (w, _SIZE, _FILTERS)).astype(np.float32) for w in _WIDTHS]
    for weights in filters:
        weights[:, 0] = np.abs(weights[:, 0]) + 0.5
    count = len(_WIDTHS) * _FILTERS
    model = Classifier(embeddings, filters, [np.zeros(_FILTERS, np.float32) for _ in _WIDTHS], np.full(count, 0.2, np.float32), -1.0, speech, np.zeros(len(names)))
    model.training = True
    moments: dict[int, np.ndarray] = {}

    def step(values: np.ndarray, gradient: np.ndarray, at=slice(None), rate: float = 0.03) -> None:
        """Adagrad."""
        seen = moments.setdefault(id(values), np.full(values.shape, 1e-3, np.float32))
        seen[at] += gradient**2
        values[at] -= rate * gradient / np.sqrt(seen[at])

    bias = np.array([model.bias], np.float32)
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(rows), max(1, len(rows) // 64)):
            own, ends = some(batch)
            if not len(own):
                continue
            best, where, vectors = model.pooled(own, ends)
            weight = np.where(toxic[batch] == 1, 2.0, 1.0)
            error = ((_sigmoid(best @ model.out + bias[0]) - toxic[batch]) * weight / len(batch)).astype(np.float32)
            back = error[:, None] * model.out * (best > 0)
            step(model.out, best.T @ error + 1e-4 * model.out)
            step(bias, np.array([error.sum()]))
            for n, weights in enumerate(model.filters):
                columns = slice(n * _FILTERS, (n + 1) * _FILTERS)
                text, filter_ = np.nonzero(back[:, columns])
                slope, at = back[:, columns][text, filter_], where[:, columns][text, filter_]
                gradient = np.zeros_like(weights)
                touched, change = [], []
                for i in range(len(weights)):
                    np.add.at(gradient[i].T, filter_, slope[:, None] * vectors[at + i])
                    for column in own.T:
                        touched.append(column[at + i])
                        change.append(slope[:, None] * weights[i][:, filter_].T)
                step(model.biases[n], np.bincount(filter_, slope, _FILTERS).astype(np.float32))
                if len(text):
                    buckets, which = np.unique(np.concatenate(touched), return_inverse=True)
                    total = np.zeros((len(buckets), _SIZE), np.float32)
                    np.add.at(total, which, np.concatenate(change))
                    step(model.embeddings, total, buckets, 0.01)
                step(weights, gradient + 1e-4 * weights)
    model.bias, model.training = float(bias[0]), False

    everything = np.concatenate([model.logits(*some(p)) if first[p[-1] + 1] > first[p[0]] else np.full(len(p), model.bias) for p in np.array_split(np.arange(len(texts)), max(1, len(texts) // 500))])
    weight = np.where(held, 4.0, 1.0) * stands_for
    for i in range(len(names)):
        model.thresholds[i] = _threshold(everything, toxic, weight * np.where(language == i, 1, _ELSEWHERE))
    return model


def _threshold(logits: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The middle of the widest gap between neighbouring logits among the cuts with the fewest weighted mistakes."""
    order = np.argsort(logits)
    ranked, signed = logits[order], np.where(toxic[order] == 1, weight[order], -weight[order])
    mistakes = np.append(0, np.cumsum(signed))
    low, high = np.append(ranked[0] - 1, ranked), np.append(ranked, ranked[-1] + 1)
    # Texts that score the same but for rounding can't be told apart by a threshold.
    mistakes[high - low < 1e-4] = np.inf
    best = np.flatnonzero(mistakes <= mistakes.min() + 1e-9)
    widest = best[np.argmax((high - low)[best])]
    return float((low[widest] + high[widest]) / 2)


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most: int = 6000) -> Classifier:
    """Train on at most ``most`` labelled documents, half of them toxic if there are enough; ``usable`` is a condition on doc_id.

    Thresholds are set for the shares of toxic and other texts among all labels, not in this sample.

    Labels of null ids or values don't count; of several for one id the highest does. Without toxic or other texts every score is low.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & (F.lit(True) if usable is None else usable)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order).limit(most // 2).union(known.where("toxic = 0").orderBy(order).limit(most // 2)).withColumnRenamed("doc_id", "label_id")
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = docs.select("doc_id", "text", lang.alias("lang")).join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id")).select("doc_id", "text", "lang", "toxic").toPandas().sort_values(["doc_id", "text"], kind="stable")
    toxic = rows["toxic"].to_numpy(np.int64)
    if len(np.unique(toxic)) < 2:
        nothing = np.zeros((_BUCKETS, _SIZE), np.float32)
        return Classifier(nothing, [np.zeros((w, _SIZE, _FILTERS), np.float32) for w in _WIDTHS], [np.zeros(_FILTERS, np.float32) for _ in _WIDTHS], np.zeros(len(_WIDTHS) * _FILTERS, np.float32), -3.0, np.zeros((_BUCKETS, 1), np.float32), np.zeros(1))
    held = (pd.util.hash_array(rows["doc_id"].to_numpy(np.int64)) % 4 == 0).astype(bool)
    counts = {r.toxic: r["count"] for r in known.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    share = np.array([counts[i] / min(counts[i], most // 2) for i in (0, 1)])
    return train(rows["text"].tolist(), toxic, rows["lang"].tolist(), held, share[toxic])


def with_scores(docs: DataFrame, model: Classifier, text: str = "text", score: str = "score") -> DataFrame:
    """Add each document's score; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c != score]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).to_pylist()
            scores = [shared.value.scores(texts[part]) for part in chunks(texts, lambda t: len(t or "") + 1)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(np.concatenate([np.empty(0), *scores]), pa.float64())], names=[*others, score])

    return docs.select(*others).mapInArrow(run, with_fields(docs, others, f"`{score}` double"))


def third(id: str = "doc_id") -> Column:
    """A document's third, by its id: 0, 1 or 2. Labels of third 1 are held out."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 3
