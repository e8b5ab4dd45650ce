"""The manifest against trees built in plain Python, from small made-up records."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from shopstream.llm import merkle

SCHEMA = "doc_id long, source string, text string, changed string, leaf_no string, size string, place int"


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _record(*values):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(leaves):
    """The root of a tree and, for each leaf, its place and siblings on each level."""
    ways, below, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for place, node in enumerate(run):
                for leaf in below[node]:
                    ways[leaf].append((place, [level[n] for n in run if n != node]))
        level, below = [_hash("".join(level[n] for n in run)) for run in runs], [sum((below[n] for n in run), []) for run in runs]
    return level[0], ways


def _expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        leaves = sorted(((r[0] is not None, r[0] or 0, _record(*r[:3]), r) for r in sources[name]), key=lambda x: x[:3])
        trees[name] = [x[3] for x in leaves], *_tree([x[2] for x in leaves])
    root, tops = _tree([trees[n][1] for n in names])
    out = []
    for name, top in zip(names, tops):
        rows, subroot, ways = trees[name]
        for row, way in zip(rows, ways):
            digest = _record(*row[:2], row[3])
            for place, siblings in way + top:
                digest = _hash("".join(siblings[:place] + [digest] + siblings[place:]))
            out.append((row[0], _record(*row[:3]), subroot, root, "".join(s for _, ss in way + top for s in ss), digest,
                        digest == root))
    return sorted(out, key=repr)


def _proofs(spark, rows, path):
    docs = spark.createDataFrame([(*r, "x", "y", 3) for r in rows], SCHEMA)
    digests = [merkle.record_digest(F.col("doc_id"), F.col("source"), F.col(c)) for c in ("text", "changed")]
    merkle.write_manifest(docs.withColumns(dict(zip(("leaf", "found"), digests))), path)
    found = merkle.check_records(spark, path)
    binary = ("leaf", "subroot", "root", "proof", "folded_root")
    return sorted((tuple(r) for r in found.withColumns({c: merkle.hex_text(F.col(c)) for c in binary}).drop("source").collect()),
                  key=repr)


@pytest.mark.parametrize("levels", [1, 10])
def test_proofs_match_plain_trees(spark, scratch, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** levels)
    rows = [(i * 7 % 41, "hot", f"text {i}\n", f"text {i}\n" if i % 3 else f"text {i}") for i in range(41)]
    # A source without a name, one with a single record, repeated rows, NULLs and a very long text.
    rows += [(1, None, "a", "a"), (2, None, None, None), (2, None, None, ""), (5, "", "ü" * 200_000, "ü" * 200_000)]
    rows += [(9, "é", "same", "same")] * 4 + [(None, "é", "", ""), (3, "z", "last", "last")]
    assert _proofs(spark, rows, os.path.join(scratch, "m")) == _expected(rows)


def test_one_record_is_its_own_root_and_no_records_give_no_rows(spark, scratch):
    row = (1, "s", "a", "a")
    assert _proofs(spark, [row], os.path.join(scratch, "one")) == _expected([row])
    assert _proofs(spark, [], os.path.join(scratch, "none")) == []
