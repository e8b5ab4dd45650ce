"""Labels spans of mixed-language text and names each text's main language."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopstream.llm.word_arrays import WORD_BYTES, word_bounds

#: Labelled documents that a model is fitted on at most.
SAMPLE_ROWS = 20_000
#: Log-probability that a change of language costs.
SWITCH_COST = 12.0
UNKNOWN = "und"
#: Letters of labelled text from which a language can rule out texts.
LEAST_LETTERS = 20_000
_BUCKETS = 1 << 15
#: First bytes of UTF-8 characters by script; all others count as Latin.
SCRIPTS = {"greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD3), "hebrew": (0xD6, 0xD7), "arabic": (0xD8, 0xDB),
           "indic": (0xE0, 0xE0), "kana": (0xE3, 0xE3), "han": (0xE4, 0xE9), "hangul": (0xEA, 0xED)}
_SCRIPT_OF = np.zeros(256, np.uint8)
for _i, (_low, _high) in enumerate(SCRIPTS.values(), 1):
    _SCRIPT_OF[_low:_high + 1] = _i
#: Words whose scores are held at once.
_BLOCK_WORDS = 1_000_000


class Model(NamedTuple):
    """Log-probabilities of letter triples by language, and of each language for a script.

    ``used`` tells the scripts that some language uses, and ``least`` is the mean
    log-probability of a triple from which a text can be in a language.
    """
    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray
    used: np.ndarray
    least: np.ndarray


#: Hashes that documents are drawn by.
_DRAWS = 1 << 62


def _letters(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte in a word the bucket of the letter triple around it and its script; and the words' sizes."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    codes = np.zeros(len(data) + 2, np.uint32)
    codes[1:-1] = WORD_BYTES[data]
    triples = (codes[:-2] * np.uint32(40503) + codes[1:-1] * np.uint32(2654435761) + codes[2:] * np.uint32(97003)
               ) * np.uint32(0x9E3779B1) >> np.uint32(17)
    inside = codes[1:-1] != 0
    starts, ends = word_bounds(codes[1:-1])
    return triples[inside], _SCRIPT_OF[data[inside]], ends - starts


def drawn_below(rows: int, total: int) -> int:
    """The hash below which about ``rows`` of ``total`` documents are drawn; never 0 while there are documents."""
    return _DRAWS if total <= rows else rows * _DRAWS // total


def train(docs: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Fit a model on at most ``rows`` documents (``text, lang``) drawn by a hash; rows with a NULL are ignored."""
    known = docs.select("text", "lang").dropna()
    drawn = known.filter(F.pmod(F.xxhash64("text"), F.lit(_DRAWS)) < drawn_below(rows, known.count()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                triples, scripts, sizes = _letters(text.as_py())
                counts = seen.setdefault(lang.as_py(), np.zeros(_BUCKETS + len(SCRIPTS) + 1))
                counts[:_BUCKETS] += np.bincount(triples, minlength=_BUCKETS)
                counts[_BUCKETS:] += np.bincount(scripts, minlength=len(SCRIPTS) + 1)
        for lang, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "at": used, "n": counts[used]})

    sums = (drawn.select("text", "lang").mapInArrow(counted, "lang string, at long, n double")
            .groupBy("lang", "at").agg(F.sum("n").alias("n")).toArrow().to_pydict())
    languages = sorted(set(sums["lang"]))
    counts = np.zeros((_BUCKETS + len(SCRIPTS) + 1, len(languages)))
    counts[sums["at"], [languages.index(x) for x in sums["lang"]]] = sums["n"]
    triples, scripts = counts[:_BUCKETS] + 0.5, counts[_BUCKETS:]
    # A script narrows the choice to the languages that use it; one that none uses leaves all of them.
    uses = scripts >= 0.01 * scripts.sum(0)
    used = uses.any(1)
    uses |= ~used[:, None]
    logs, sizes = np.log(triples / triples.sum(0)), counts[:_BUCKETS].sum(0)
    # Halfway between the language's own text and letters drawn at random; with little text it rules nothing out.
    least = ((counts[:_BUCKETS] * logs).sum(0) / np.maximum(1, sizes) - np.log(_BUCKETS)) / 2
    return Model(languages, logs.astype(np.float32), np.where(uses, 0, -1e4).astype(np.float32), used,
                 np.where(sizes < LEAST_LETTERS, -1e4, least).astype(np.float32))


def _word_scores(text: str, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's score by language, its size, and whether a language uses its script."""
    triples, scripts, sizes = _letters(text)
    starts = np.cumsum(sizes) - sizes
    script = np.maximum.reduceat(scripts, starts)
    return np.add.reduceat(model.triples[triples], starts) + model.scripts[script], sizes, model.used[script]


def _fits(scores: np.ndarray, sizes: np.ndarray, known: np.ndarray, path: np.ndarray, model: Model) -> bool:
    """Whether the words are in the languages that ``path`` gives them."""
    above = scores[np.arange(len(path)), path] - model.least[path] * sizes
    return bool(2 * sizes[known].sum() >= sizes.sum() and above[known].sum() >= 0)


def best_paths(scores: list[np.ndarray], cost: float) -> list[np.ndarray]:
    """For each text the labels of its words with the largest sum of scores less ``cost`` per change.

    All texts advance together, a word at a time; ties keep the label before.
    """
    lengths = np.array([len(s) for s in scores])
    order = np.argsort(-lengths, kind="stable")
    steps = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(steps), side="left")
    offsets = np.concatenate([[0], np.cumsum(active)]).astype(np.int64)
    if not steps:
        return [np.zeros(0, np.int64) for _ in scores]
    n_labels = scores[0].shape[1]
    by_step = np.empty((offsets[-1], n_labels), np.float32)
    for rank, i in enumerate(order):
        by_step[offsets[:lengths[i]] + rank] = scores[i]
    leader = np.empty(offsets[-1], np.int64)
    jumps = np.zeros((offsets[-1], n_labels), bool)
    value = by_step[:active[0]].astype(np.float64)
    last = value.argmax(1)
    for t in range(1, steps):
        m, at = active[t], slice(offsets[t], offsets[t + 1])
        value = value[:m]
        leader[at] = value.argmax(1)
        floor = value.max(1, keepdims=True) - cost
        jumps[at] = value < floor
        value = np.maximum(value, floor) + by_step[at]
        last[:m] = value.argmax(1)
    labels = np.empty(offsets[-1], np.int64)
    now = np.zeros(0, np.int64)
    for t in range(steps - 1, -1, -1):
        m = active[t]
        now = np.concatenate([now, last[len(now):m]])
        labels[offsets[t]:offsets[t] + m] = now
        if t:
            rows = offsets[t] + np.arange(m)
            now = np.where(jumps[rows, now], leader[rows], now)
    paths = [np.zeros(0, np.int64)] * len(scores)
    for rank, i in enumerate(order):
        paths[i] = labels[offsets[:lengths[i]] + rank]
    return paths


def _labelled(texts: list[str | None], model: Model, cost: float) -> list[dict]:
    lettered = [any(map(str.isalpha, t or "")) for t in texts]
    out = [{"lang": UNKNOWN, "score": 0.0, "spans": [], "known": known and not model.languages} for known in lettered]
    usable = [i for i, known in enumerate(lettered) if known and model.languages]
    usable.sort(key=lambda i: len(texts[i]))
    block, held = [], 0
    for n, i in enumerate(usable):
        block.append((i, *_word_scores(texts[i], model)))
        held += len(block[-1][2])
        if held < _BLOCK_WORDS and n + 1 < len(usable):
            continue
        for (i, scores, sizes, known), path in zip(block, best_paths([b[1] for b in block], cost)):
            shares = np.bincount(path, sizes, len(model.languages)) / sizes.sum()
            starts = np.flatnonzero(np.diff(path, prepend=-1))
            out[i] = {"lang": model.languages[shares.argmax()], "score": float(shares.max()), "spans": [
                {"start": int(a), "end": int(b), "lang": model.languages[path[a]]}
                for a, b in zip(starts, [*starts[1:], len(path)])], "known": _fits(scores, sizes, known, path, model)}
        block, held = [], 0
    return out


def identify_language(text: Column, model: Model, cost: float = SWITCH_COST) -> Column:
    """A struct ``lang, score, spans, known`` for a text.

    A word's letter triples give it a score for each language that uses its
    script, and the best sequence of labels, where each change costs ``cost``,
    splits the text into ``spans`` (``start`` and ``end`` count words from 0).
    ``lang`` covers most of the letters and ``score`` is its share of them.
    NULL and texts without a letter get ``und``, 0 and no spans.

    ``known`` is false where most letters are in scripts that no learned
    language uses, or where the letter triples are nearer to random ones than
    to the languages of their spans.  If no language was learned, it is true
    for every text with a letter.
    """
    @arrow_udf("struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>, known: boolean>")
    def labelled(texts: pa.Array) -> pa.Array:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
        return pa.array(_labelled(texts.to_pylist(), model, cost),
                        pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span)), ("known", pa.bool_())]))

    return labelled(text)


def in_known_language(text: Column, lang: Column, model: Model) -> Column:
    """Whether a text is in a language that labelled texts have, as :func:`identify_language` finds.

    A text with a label ``lang`` is.  NULL and texts without a letter are in no language.
    """
    found = identify_language(text, model)
    return found["known"] | (lang.isNotNull() & (found["lang"] != UNKNOWN))
