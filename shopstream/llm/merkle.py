"""Merkle trees over a dataset's records, with a proof for each record.

The records of every source form a tree of their own, and the roots of these
trees are the leaves of one tree on top.  A node is the SHA-256 of its
children's digests, written as hex text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.numbering import in_order, placed, runs_of

#: Children of a node.
FAN = 3
#: Levels inside a block.  Nodes above are stored once for each block below
#: them, so that no more than ``BLOCK`` leaves ever look up the same row.
BLOCK_LEVELS = 10
BLOCK = FAN ** BLOCK_LEVELS
NODES = "block long, node long, parent long, turn int, members array<binary>"

_STEP = """
  SELECT c.leaf_no, c.block, n.parent, n.turn,
         unhex(sha2(lower(hex(reduce(transform(n.members, (m, i) -> if(i = c.turn, c.digest, m)), X'',
                                     (a, m) -> concat(a, m)))), 256)) AS digest,
         reduce(filter(n.members, (m, i) -> i != c.turn), X'', (a, m) -> concat(a, m)) AS siblings, c.step + 1 AS step
  FROM {below} c JOIN {{nodes}} n ON n.block = c.block AND n.node = c.parent"""
#: The way of every leaf to the root: a row for each node that it meets.
CLIMB_SQL = ("WITH RECURSIVE climb AS (" + _STEP.format(below="{leaves}") + "\n  UNION ALL" + _STEP.format(below="climb")
             + ")\nSELECT leaf_no, digest, siblings, step FROM climb LIMIT ALL")


def hex_text(digests: Column) -> Column:
    """Binary digests as lower-case hex text."""
    return F.lower(F.hex(digests))


def record_digest(*columns: Column) -> Column:
    """The digest of some values in order: ``-`` for NULL, else the length in bytes, ``:`` and the value as text."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*map(part, columns)), 256))


def _build(leaves: DataFrame, path: str) -> list[DataFrame]:
    """The levels above ``leaves`` (``tree, place, size, digest``), each written below ``path``.

    Rows have ``members``, the digests of their children; ``size`` counts the tree's nodes on their level.
    """
    spark, levels, widest = leaves.sparkSession, [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        runs = levels[-1].filter("size > 1").groupBy("tree", "size", F.expr(f"place div {FAN}").alias("place")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("run"))
        level = runs.select("tree", "place", F.ceil(F.col("size") / FAN).alias("size"), F.col("run.digest").alias("members"))
        joined = F.reduce("members", F.lit(b""), lambda a, m: F.concat(a, m))
        file = f"{path}/level={len(levels)}"
        level.withColumn("digest", F.unhex(F.sha2(hex_text(joined), 256))).write.parquet(file)
        levels.append(spark.read.parquet(file))
        widest = -(-widest // FAN)
    return levels


def _linked(level: DataFrame, height: int, trees: DataFrame, n_trees: int) -> DataFrame:
    """The nodes of the sources' trees at ``height`` with their ``block``, ``node``, ``parent`` and ``turn``."""
    below = max(0, BLOCK_LEVELS - height)
    width, top = FAN ** below, F.col("size") == 1
    if height <= BLOCK_LEVELS:
        level = level.withColumn("b", F.expr(f"place div {width}"))
    else:
        span = FAN ** (height - BLOCK_LEVELS)
        blocks = trees.select("tree", F.explode("blocks").alias("b")).withColumn("place", F.expr(f"b div {span}"))
        level = level.join(blocks, ["tree", "place"])
    inner = F.col("place") % width if below else F.lit(0)
    parent = F.lit((height + 1) * BLOCK) + F.floor(inner / FAN)
    return level.withColumns({
        "block": F.shiftleft(F.col("tree"), 32) + F.col("b"), "node": height * BLOCK + inner,
        "parent": parent if n_trees > 1 else F.when(~top, parent),
        "turn": (F.when(top, F.col("tree")).otherwise(F.col("place")) % FAN).cast("int")})


def write_manifest(records: DataFrame, path: str) -> None:
    """Build the trees of ``records`` (``doc_id, source, leaf, found``) below a new folder ``path``.

    ``leaf`` is a record's digest, ``found`` the one that its proof is to be
    checked with.  Leaves are ordered by ``doc_id``, NULL first and ties by
    digest, so repeated rows are leaves of their own; sources are ordered by
    their bytes, NULL first.  Three tables are left: ``leaves``, ``nodes``, whose
    rows name their parent, and ``trees``, one row per source.
    """
    spark, group = records.sparkSession, ["name"]
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = in_order(records.select(name.alias("name"), "doc_id", "leaf", "found"), ["name", "doc_id", "leaf"],
                       f"{path}/ordered")
    runs = runs_of(leaves, group)
    names = in_order(runs.select("name", F.col("size").alias("n_leaves")).distinct(), group, f"{path}/names")
    names = placed(names, runs_of(names, []), [])
    n_trees = names.count()
    numbered = runs.join(names.select("name", F.col("place").alias("tree")), "name")
    leaves = placed(leaves, numbered, group).withColumn("digest", F.col("leaf"))
    levels = _build(leaves, f"{path}/levels")

    roots = None
    for height, level in enumerate(levels):
        done = level.filter("size = 1").select("tree", F.col("digest").alias("subroot"), F.lit(height).alias("height"))
        roots = done if roots is None else roots.unionByName(done)
    blocks = F.sequence(F.lit(0), F.floor((F.col("n_leaves") - 1) / BLOCK))
    names = names.select(F.col("place").alias("tree"), F.expr("if(name = '', null, substr(name, 2))").alias("source"), "n_leaves")
    names.join(roots, "tree").withColumn("blocks", blocks).write.parquet(f"{path}/trees")
    trees = spark.read.parquet(f"{path}/trees")

    _linked(leaves, 0, trees, n_trees).select(
        F.col("at").alias("leaf_no"), "tree", "doc_id", "leaf", "found", "block", "parent", "turn").write.parquet(f"{path}/leaves")
    nodes = spark.createDataFrame([], NODES)
    for height, level in enumerate(levels[1:], 1):
        nodes = nodes.unionByName(_linked(level, height, trees, n_trees).select(nodes.columns))
    tops = _build(trees.select(F.lit(-1).alias("tree"), F.col("tree").alias("place"), F.lit(n_trees).alias("size"),
                               F.col("subroot").alias("digest")), f"{path}/top")
    for up, level in enumerate(tops[1:], 1):
        below = trees.select("tree", "height", F.explode("blocks").alias("b"), F.expr(f"tree div {FAN ** up}").alias("place"))
        node = (F.col("height") + up) * BLOCK
        nodes = nodes.unionByName(level.drop("tree").join(below, "place").select(
            (F.shiftleft(F.col("tree"), 32) + F.col("b")).alias("block"), node.alias("node"),
            F.when(F.col("size") > 1, node + BLOCK).alias("parent"), (F.col("place") % FAN).cast("int").alias("turn"), "members"))
    nodes.write.parquet(f"{path}/nodes")
    tops[-1].select(F.col("digest").alias("root")).write.parquet(f"{path}/root")


def check_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of a manifest: ``doc_id, source, leaf, subroot, root, proof, folded_root, verified``.

    Every leaf climbs to the root, collecting its siblings' digests in ``proof``
    and folding its ``found`` digest with them; the record is as it was when
    that gives the root.  All digests are binary.
    """
    leaves, nodes, trees, top = (spark.read.parquet(f"{path}/{table}") for table in ("leaves", "nodes", "trees", "root"))
    root = F.lit(bytes(top.first().root) if not top.isEmpty() else None).cast("binary")
    starts = leaves.select("leaf_no", "block", "parent", "turn", F.col("found").alias("digest"), F.lit(0).alias("step"))
    way = spark.sql(CLIMB_SQL, leaves=starts, nodes=nodes).groupBy("leaf_no").agg(
        F.array_sort(F.collect_list(F.struct("step", "siblings"))).alias("way"),
        F.max_by("digest", "step").alias("folded_root"))
    # A record that is alone has no way to go: it is the root.
    proof = F.reduce(F.coalesce("way.siblings", F.array()), F.lit(b""), lambda a, s: F.concat(a, s))
    folded = F.coalesce("folded_root", "found")
    return (leaves.join(way, "leaf_no", "left").join(trees.select("tree", "source", "subroot"), "tree")
            .select("doc_id", "source", "leaf", "subroot", root.alias("root"), proof.alias("proof"),
                    folded.alias("folded_root"), (folded == root).alias("verified")))
