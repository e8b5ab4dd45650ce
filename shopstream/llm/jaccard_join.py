"""Joins documents whose sets of word runs are similar, through equal prefixes of MinHash labels."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopstream.llm.components import connected_components, stored
from shopstream.llm.word_arrays import mix, shingles

#: Labels of a text, and hashes in a full label.
TREES, DEPTH = 16, 8
#: Texts and hashes of one side that a task compares at once.
BLOCK_TEXTS, BLOCK_HASHES = 256, 1_000_000
#: Rows of one or more nodes whose labels are compared at once.
COMPARED_ROWS = 500
_SEEDS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest label prefix by which pairs at ``threshold`` meet in some tree with chance ``recall``.

    Starts from whole labels and shortens them a hash at a time.
    """
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set, a row per tree."""
    low = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for part in range(0, len(hashes), 2048):
        low = np.minimum(low, np.multiply.outer(_SEEDS, hashes[part:part + 2048]).min(1))
    return low.reshape(TREES, DEPTH)


def _prefixes(signed: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit node key per tree for the first ``length`` hashes of its label."""
    key = np.arange(1, TREES + 1, dtype=np.uint64)
    for level in range(length):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signed[:, level])
    return key.view(np.int64)


def shared_counts(sets: list[np.ndarray], rows: range) -> Iterator[np.ndarray]:
    """For each set in ``rows`` the number of its members in every set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    members, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    owners = owner[np.argsort(inverse, kind="stable")]
    ends = np.cumsum(np.bincount(inverse, minlength=len(members)))
    starts = np.concatenate([[0], ends[:-1]])
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    for i in rows:
        own = inverse[first[i]:first[i + 1]]
        sizes = ends[own] - starts[own]
        at = np.arange(sizes.sum()) + np.repeat(starts[own] - np.cumsum(sizes) + sizes, sizes)
        yield np.bincount(owners[at], minlength=len(sets))


def _links(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], across: bool, threshold: float
           ) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of similar ones, and the smallest id it is joined to, inside a pair of blocks.

    ``across`` two different blocks only pairs of both sides count, as each is compared with itself elsewhere.
    """
    if across and (sides == sides[0]).all():
        return np.zeros(len(ids), np.int64), ids
    sizes = np.array([len(s) for s in sets])
    similar = np.zeros((len(ids), len(ids)), bool)
    for i, shared in enumerate(shared_counts(sets, range(len(sets)))):
        similar[i] = shared >= threshold * (sizes + sizes[i] - shared) - 1e-9
    np.fill_diagonal(similar, False)
    if across:
        similar &= sides[:, None] != sides
    joined = ids.copy()
    while True:
        low = np.minimum(joined, np.where(similar, joined, np.iinfo(np.int64).max).min(1))
        if (low == joined).all():
            return similar.sum(1), joined
        joined = low


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Deal the texts of groups of ``n_blocks`` blocks out to every pair of blocks: ``low, high, side``."""
    own = F.pmod(F.xxhash64("text_id"), F.col("n_blocks")).cast("int")
    return (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other"),
                          "side": F.col("own") > F.col("other")}).drop("own", "other", "n_blocks"))


def linked_ids(keys: np.ndarray, ids: np.ndarray, sketches: np.ndarray, least: float) -> np.ndarray:
    """The smallest id that chains of alike sketches lead to from each row, inside runs of equal ``keys``."""
    pairs = []
    for apart in range(1, len(ids)):
        first = np.flatnonzero(keys[apart:] == keys[:-apart])
        if not len(first):
            break
        alike = (sketches[first] == sketches[first + apart]).mean(1) >= least
        pairs.append(np.stack([first[alike], first[alike] + apart]))
    a, b = np.concatenate(pairs, 1) if pairs else np.zeros((2, 0), np.int64)
    joined = ids.copy()
    while True:
        before, low = joined.copy(), np.minimum(joined[a], joined[b])
        np.minimum.at(joined, a, low)
        np.minimum.at(joined, b, low)
        if (joined == before).all():
            return joined


def _likely_links(members: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` that join the texts of each node whose sketches are about as alike as ``threshold``.

    ``members`` has ``node, text_id, sketch, n_blocks``.  The share of equal
    hashes estimates the similarity; five standard errors are allowed for, so
    next to no pair at the threshold is missed.
    """
    least = threshold - 5 * (threshold * (1 - threshold) / (TREES * DEPTH)) ** 0.5

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in itertools.chain(batches, [None]):
            parts = [b for b in (waiting, batch) if b is not None and len(b)]
            if not parts:
                continue
            table = pa.Table.from_batches(parts)
            keys = table["key"].to_numpy()
            # The last run may go on in the next batch.
            end = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            waiting = table.slice(end).combine_chunks().to_batches()[0] if end < len(keys) else None
            ids, sketches = table["text_id"].to_numpy(), table["sketch"]
            cuts = np.concatenate([[0], np.flatnonzero(keys[1:end] != keys[:max(0, end - 1)]) + 1, [end]])
            at = 0
            while at < end:
                # Some whole runs at a time, as the pairs of long runs take memory.
                to = int(cuts[min(np.searchsorted(cuts, at + COMPARED_ROWS), len(cuts) - 1)])
                rows = np.frombuffer(b"".join(sketches.slice(at, to - at).to_pylist()), np.uint8).reshape(to - at, -1)
                joined = linked_ids(keys[at:to], ids[at:to], rows, least)
                new = joined != ids[at:to]
                yield pa.RecordBatch.from_pydict({"a": ids[at:to][new], "b": joined[new]})
                at = to

    dealt = _in_blocks(members).select(F.xxhash64("node", "low", "high").alias("key"), "text_id", "sketch")
    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "a long, b long").distinct()


def similar_documents(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.995) -> DataFrame:
    """One row per document: ``doc_id, class_id, text_id, n_copies, n_links``.

    Texts are compared by their sets of runs of ``words`` words (A-Z
    lower-cased; a shorter text is one run), and are similar at a Jaccard index
    of ``threshold`` or more.  Documents with equal sets are copies, and
    ``text_id`` is the smallest id among them.  ``n_links`` counts the similar
    texts other than copies, and ``class_id`` is the smallest id that a chain of
    similar texts leads to.  NULL texts and texts without words are similar to
    none.  Columns of ``docs`` beside ``doc_id`` and ``text`` are ignored; a NULL
    id takes no part and keeps NULL as its class.

    Each text has several labels of MinHash values, and texts that share a prefix
    of the length that reaches ``recall`` are candidates.  Those whose labels
    as a whole make the threshold likely are linked.  Texts that hang together
    by such links form groups, whose sets are then compared exactly, large
    groups in pairs of blocks, so no task holds a whole group.
    """
    length = prefix_length(threshold, recall)

    @arrow_udf("struct<content: binary, size: int, nodes: array<long>, sketch: binary>")
    def signed(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = shingles((text.as_py() or "").encode(), words)
            both = np.array([np.bitwise_xor.reduce(found), mix(found).sum(dtype=np.uint64)], np.uint64)
            label = signature(found) if len(found) else None
            rows.append(None if label is None else {
                "content": both.tobytes(), "size": len(found), "nodes": _prefixes(label, length),
                "sketch": mix(label).astype(np.uint8).tobytes()})
        return pa.array(rows, pa.struct([("content", pa.binary()), ("size", pa.int32()),
                                         ("nodes", pa.list_(pa.int64())), ("sketch", pa.binary())]))

    @arrow_udf("array<long>")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([shingles((t.as_py() or "").encode(), words).view(np.int64) for t in texts],
                        pa.list_(pa.int64()))

    signs = stored(docs.select("doc_id", signed("text").alias("s")).select("doc_id", "s.*"), "jaccard-signatures")
    copies = stored(signs.filter("doc_id is not null and content is not null").groupBy("content")
                    .agg(F.min("doc_id").alias("text_id"), F.count("*").alias("n_copies"),
                         F.first("size").alias("size"), F.first("nodes").alias("nodes"),
                         F.first("sketch").alias("sketch")), "jaccard-copies")
    members = copies.select("text_id", F.explode("nodes").alias("node"))
    shared = members.groupBy("node").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("n_blocks"),
                                         F.count("*").alias("n")).filter("n > 1")
    chained = _likely_links(members.join(shared, "node").drop("n").join(copies.select("text_id", "sketch"), "text_id"), threshold)
    groups = stored(connected_components(chained).join(copies.drop("sketch", "nodes"), F.col("id") == F.col("text_id"))
                    .select("component", "text_id", "size"), "jaccard-groups")
    blocks = groups.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_HASHES)).cast("int").alias("n_blocks"))
    dealt = _in_blocks(groups.join(blocks, "component")).drop("size")
    sets = (docs.select(F.col("doc_id").alias("text_id"), "text")
            .join(groups.select("text_id"), "text_id", "left_semi").dropDuplicates(["text_id"])
            .select("text_id", hashed("text").alias("hashes")))

    def compared(table: pa.Table) -> pa.Table:
        ids = table["text_id"].to_numpy()
        found, joined = _links(ids, np.array(table["side"].to_pylist()),
                               [h.values.to_numpy().view(np.uint64) for h in table["hashes"]],
                               table["low"][0].as_py() != table["high"][0].as_py(), threshold)
        return pa.table({"a": ids, "b": joined, "n": found})

    links = stored(dealt.join(sets, "text_id").groupBy("component", "low", "high")
                   .applyInArrow(compared, "a long, b long, n long"), "jaccard-links")
    counts = links.groupBy(F.col("a").alias("text_id")).agg(F.sum("n").alias("n_links"))
    classes = connected_components(links.select("a", "b")).withColumnRenamed("id", "text_id")
    texts = (copies.select("content", "text_id", "n_copies").join(counts, "text_id", "left")
             .join(classes, "text_id", "left"))
    return (signs.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("content")).alias("content"))
            .join(texts, "content", "left")
            .select("doc_id", F.coalesce("component", "text_id", "doc_id").alias("class_id"),
                    F.coalesce("text_id", "doc_id").alias("text_id"),
                    F.coalesce("n_copies", F.lit(1)).alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
