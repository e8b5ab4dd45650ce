"""Scores document quality with gradient-boosted trees over document statistics."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopstream.llm.word_arrays import word_hashes

#: Labelled documents that a model is fitted on at most.
SAMPLE_ROWS = 20_000
#: Characters whose shares are statistics, by kind.
_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " ", "\n", ".", ",", "!", "?",
          "|", "#$%&*@^~", "<>{}[]()=/\\", "-_+:;'\"")
_KIND_TABLE = np.array([[chr(b) in kind for b in range(256)] for kind in _KINDS], np.float64).T


def statistics(text: str | None) -> np.ndarray:
    """Shares of kinds of characters, repeated words and repeated lines of a text; NULL counts as empty."""
    data = (text or "").encode()
    words, lines = word_hashes(data), (text or "").split("\n")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size, n_words = max(1, len(data)), max(1, len(words))
    repeats = np.count_nonzero(words[1:] == words[:-1]) / n_words
    return np.concatenate([
        counts @ _KIND_TABLE / size,
        [counts[128:].sum() / size, np.log1p(len(data)), len(words) / size, repeats,
         len(np.unique(words)) / n_words, len(set(lines)) / len(lines), np.log1p(len(data) / len(lines))]])


N_STATISTICS = len(statistics(None))


def statistics_of(texts: pa.Array) -> np.ndarray:
    """One row of :func:`statistics` per text."""
    return np.array([statistics(t.as_py()) for t in texts]).reshape(len(texts), N_STATISTICS)


class Trees(NamedTuple):
    """Complete binary trees of equal depth, node ``i`` having the children ``2i+1`` and ``2i+2``."""
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``, all trees walked at once."""
        n_trees, n_inner = self.feature.shape
        trees, rows = np.arange(n_trees), np.arange(len(x))[:, None]
        node = np.zeros((len(x), n_trees), np.int64)
        while node.size and node[0, 0] < n_inner:
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        total = self.base + (self.leaf[trees, node - n_inner].sum(1) if n_trees else np.zeros(len(x)))
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.2,
              ridge: float = 1.0) -> Trees:
    """Boost trees for the logistic loss on histograms of binned features.

    Without both labels the model is constant: their share, or 0.5 without rows.
    """
    share = float(y.mean()) if len(y) else 0.5
    base = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    inner = 2 ** depth - 1
    if share in (0.0, 1.0) or not len(y):
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.array([np.searchsorted(cuts[:, f], x[:, f]) for f in range(x.shape[1])]).T
    n_features = x.shape[1]
    cells = binned + np.arange(n_features) * bins
    features, thresholds, leaves = [], [], []
    raw = np.full(len(y), base)
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-raw))
        slope, curve = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            at = (node[:, None] * n_features * bins + cells).ravel()
            sums = [np.bincount(at, np.repeat(v, n_features), 2 ** level * n_features * bins)
                    .reshape(2 ** level, n_features, bins).cumsum(2) for v in (slope, curve)]
            left_g, left_h = (s[:, :, :-1] for s in sums)
            all_g, all_h = (s[:, :, -1:] for s in sums)
            gain = left_g ** 2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge)
            best = gain.reshape(2 ** level, -1).argmax(1)
            chosen, cut = best // (bins - 1), best % (bins - 1)
            first = 2 ** level - 1
            feature[first:2 * first + 1], threshold[first:2 * first + 1] = chosen, cuts[cut, chosen]
            node = 2 * node + (binned[np.arange(len(y)), chosen[node]] > cut[node])
        g, h = (np.bincount(node, v, inner + 1) for v in (slope, curve))
        leaf = -rate * g / (h + ridge)
        raw += leaf[node]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), base)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` documents with their labels, drawn by a hash of ``doc_id``.

    The ids drawn are broadcast, so the documents are not shuffled.
    """
    drawn = labels.dropna().orderBy(F.xxhash64("doc_id"), *labels.columns).limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Trees:
    """Fit a model on documents (``doc_id, text``) and labels (``doc_id, label``, 0 or 1).

    At most ``rows`` labelled documents are used; NULL labels are ignored.
    """
    @arrow_udf("array<double>")
    def measured(text: pa.Array) -> pa.Array:
        return pa.array(list(statistics_of(text)), pa.list_(pa.float64()))

    got = labelled_sample(docs, labels.select("doc_id", "label"), rows).select(
        "doc_id", measured("text").alias("x"), "label").toArrow().sort_by("doc_id").to_pydict()
    return fit_trees(np.array(got["x"]).reshape(len(got["x"]), N_STATISTICS), np.array(got["label"], float))


def quality_score(text: Column, model: Trees) -> Column:
    """The probability of label 1 for a text; NULL and empty texts are scored like any other."""
    @arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics_of(texts)))

    return scored(text)
