"""Fits sampling rates for documents so that domains reach target shares of all tokens."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopstream.llm.components import stored
from shopstream.llm.quality import N_STATISTICS, SAMPLE_ROWS, labelled_sample, statistics, statistics_of
from shopstream.llm.word_arrays import word_hashes

#: Words share a bucket by their hash; with fewer, common words would hide the telling ones.
_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
#: Documents added to a word's counts, seen and expected, so that a chance find has little weight.
_PRIOR = 1.0
#: Passes over the documents at most, and the error of a domain's total, as a share of all tokens, that ends them.
PASSES, TOLERANCE = 25, 1e-4


class DomainModel(NamedTuple):
    """Softmax regression on document statistics and on the most telling words."""
    domains: list[str]
    words: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def posteriors(self, stats: np.ndarray, buckets: list[np.ndarray]) -> np.ndarray:
        x = np.hstack([stats, _evidence(self.words, buckets)])
        return _softmax(_standard(x, self.mean, self.scale) @ self.weights)


def _softmax(raw: np.ndarray) -> np.ndarray:
    raised = np.exp(raw - raw.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


def _standard(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.hstack([np.clip((x - mean) / scale, -8, 8), np.ones((len(x), 1))])


def _buckets(text: str) -> np.ndarray:
    return np.unique(word_hashes(text.encode()) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def _log_odds(buckets: list[np.ndarray], y: np.ndarray, n_domains: int) -> np.ndarray:
    """How much likelier a word is in documents of each domain than in all; a word seen rarely tells little."""
    seen = np.array([np.bincount(np.concatenate([b for b, k in zip(buckets, y) if k == d] or [np.zeros(0, int)]),
                                 minlength=_BUCKETS) for d in range(n_domains)], float)
    sizes = np.bincount(y, minlength=n_domains)[:, None]
    share = seen.sum(0) / max(1, sizes.sum())
    return np.log((seen + _PRIOR) / (sizes * share + _PRIOR)).T.astype(np.float32, order="C")


def _evidence(words: np.ndarray, buckets: list[np.ndarray]) -> np.ndarray:
    """For each domain the mean log-odds of a text's three most telling words."""
    top = [np.sort(words[b], 0)[-3:].mean(0) if len(b) else np.zeros(words.shape[1]) for b in buckets]
    return np.array(top).reshape(len(buckets), words.shape[1])


def train_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], default: str,
                  rows: int = SAMPLE_ROWS) -> DomainModel:
    """Fit a classifier on documents (``doc_id, text``) and a labelled table (``doc_id, domain``).

    At most ``rows`` labelled documents are used, those with NULLs or other
    domains are not.  Without any, every document is of the domain ``default``.
    """
    @arrow_udf("struct<stats: array<double>, buckets: array<long>>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([{"stats": statistics(t.as_py()), "buckets": _buckets(t.as_py() or "")} for t in texts],
                        pa.struct([("stats", pa.list_(pa.float64())), ("buckets", pa.list_(pa.int64()))]))

    known = labelled.select("doc_id", "domain").filter(F.col("domain").isin(domains))
    got = labelled_sample(docs, known, rows).select("doc_id", measured("text").alias("m"), "domain").toArrow()
    got = got.sort_by("doc_id")
    measures = got["m"].combine_chunks()
    return fit_domains(np.array(measures.field("stats").to_pylist()),
                       [b.values.to_numpy() for b in measures.field("buckets")],
                       np.array([domains.index(d) for d in got["domain"].to_pylist()], int), domains, default)


def fit_domains(stats: np.ndarray, buckets: list[np.ndarray], y: np.ndarray, domains: list[str], default: str
                ) -> DomainModel:
    """Fit a classifier on texts' statistics and word buckets; ``y`` holds places in ``domains``."""
    n = len(domains)
    if not len(y):
        size = N_STATISTICS + n
        weights = np.zeros((size + 1, n))
        weights[-1, domains.index(default)] = 50
        return DomainModel(domains, np.zeros((_BUCKETS, n)), np.zeros(size), np.ones(size), weights)
    # Each half gets its evidence from words of the other, as for texts not seen before.
    evidence, half = np.zeros((len(y), n)), np.arange(len(y)) % 2
    for side in (0, 1):
        fitted = _log_odds([b for b, h in zip(buckets, half) if h != side], y[half != side], n)
        evidence[half == side] = _evidence(fitted, [b for b, h in zip(buckets, half) if h == side])
    x = np.hstack([stats, evidence])
    mean, scale = x.mean(0), x.std(0) + 1e-6
    x, aim = _standard(x, mean, scale), np.eye(n)[y]
    weights, speed = np.zeros((x.shape[1], n)), 0.0
    step = 2 / np.linalg.eigvalsh(x.T @ x / len(x))[-1]
    for _ in range(600):
        speed = 0.9 * speed - 0.3 * step * (x.T @ (_softmax(x @ weights) - aim) / len(x) + 1e-4 * weights)
        weights = weights + speed
    # No text is taken for a domain without labelled documents.
    weights[-1, np.bincount(y, minlength=n) == 0] -= 1000
    return DomainModel(domains, _log_odds(buckets, y, n), mean, scale, weights)


def _rate(pull: np.ndarray) -> Column:
    """A document's rate: 1 moved against the gradients summed in ``pull``, and never below 0."""
    return F.greatest(F.lit(0.0), F.lit(1.0) - sum(F.get("posteriors", F.lit(k)) * float(v) for k, v in enumerate(pull)))


def fit_rates(soft: DataFrame, shares: np.ndarray, whole: int) -> np.ndarray:
    """The summed gradient that brings expected domain totals to ``shares`` of the tokens used.

    Minimises the squared distance of the domains' expected totals from their
    targets over non-negative rates.  The gradient for a document is its
    posteriors times the domains' errors, so a pass over the documents sums a
    few numbers, and a rate follows from the summed gradients alone.  Steps are
    scaled by the curvature, and halved where the distance grows.  The domain
    ``whole`` keeps its tokens; others are cut or repeated to reach their share,
    unless they have no text at all.
    """
    n = len(shares)
    part = lambda k: F.col("n_tokens") * F.get("posteriors", F.lit(k))

    def totals(pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rate = _rate(pull)
        sums = [F.sum(part(k) * rate) for k in range(n)] + [
            F.sum(F.when(rate > 0, part(k) * F.get("posteriors", F.lit(j)))) for k in range(n) for j in range(n)]
        got = np.array([v or 0.0 for v in soft.agg(*sums).first()])
        return got[:n], got[n:].reshape(n, n)

    pull = np.zeros(n)
    now, curve = totals(pull)
    everything = now.sum()
    target = np.where(now > 1e-9 * everything, shares * now[whole] / shares[whole], now)
    error, step = now - target, 1.0
    for _ in range(PASSES):
        if np.abs(error).max() <= TOLERANCE * everything or step < 1e-3:
            break
        move = np.linalg.solve(curve + 1e-6 * everything * np.eye(n), error)
        now, new_curve = totals(pull + step * move)
        if np.linalg.norm(now - target) < np.linalg.norm(error):
            pull, error, curve, step = pull + step * move, now - target, new_curve, min(1.0, 2 * step)
        else:
            step /= 2
    return pull


def mix_documents(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], whole: str) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, posteriors, rate, kept, times``.

    ``weights`` are the shares of all tokens that each domain should have,
    beside the tokens of the domain ``whole``, which are all used;
    ``labelled`` (``doc_id, domain``) names the domain of some documents, and a
    classifier gives every document its likely domains.  ``rate`` is how often
    to use a document, and ``times`` how often it is drawn: the whole part of the
    rate, and once more with the chance of the rest, by a hash of its id and
    text.  ``kept`` documents are drawn at least once.  Tokens are counted as words;
    NULL text has none.  A NULL id is a document like any other.
    """
    if min(weights.values()) < 0 or weights.get(whole, 0) <= 0:
        raise ValueError("weights must be non-negative, and positive for the domain that is kept whole")
    domains = sorted(weights)
    model = train_domains(docs, labelled, domains, whole)

    @arrow_udf("struct<n_tokens: long, posteriors: array<double>>")
    def judged(texts: pa.Array) -> pa.Array:
        plain = [t.as_py() or "" for t in texts]
        soft = model.posteriors(statistics_of(texts), [_buckets(t) for t in plain])
        return pa.array([{"n_tokens": len(word_hashes(t.encode())), "posteriors": p} for t, p in zip(plain, soft)],
                        pa.struct([("n_tokens", pa.int64()), ("posteriors", pa.list_(pa.float64()))]))

    soft = stored(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("draw"), judged("text").alias("j"))
                  .select("doc_id", "draw", "j.*"), "mixing")
    shares = np.array([weights[d] for d in domains]) / sum(weights.values())
    rate = _rate(fit_rates(soft, shares, domains.index(whole)))
    chance = F.pmod("draw", F.lit(1 << 30)) / float(1 << 30)
    times = F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")
    return (soft.withColumn("rate", rate).withColumn("times", times.cast("int"))
            .select("doc_id", "n_tokens", "posteriors", "rate", (F.col("times") > 0).alias("kept"), "times"))


def draw_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as many ``times`` as :func:`mix_documents` drew it; rows without an id stay once."""
    others = mixed.filter("doc_id is not null and times != 1").groupBy("doc_id").agg(F.min("times").alias("_times"))
    return (docs.join(others, "doc_id", "left")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("_times", F.lit(1)))))
            .select(docs.columns))
