"""Groups documents whose texts are equal and names the one that stays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.expressions import ascii_lower


def exact_duplicates(docs: DataFrame, keep: str = "largest", content_hash: Callable[[Column], Column] = F.md5
                     ) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; NULL counts as
    empty.  Of equal texts the row with the ``largest`` or ``smallest`` id
    stays.  Rows are grouped by a 128-bit ``content_hash`` together with the
    text itself, so its bytes decide where hashes collide; copies are merged in
    each partition before the shuffle.  Each row finds its group again by the
    hash and the text's SHA-256.  A repeated id counts once per row, and all
    its rows are marked as kept if it stays; a NULL id stays only where its
    group has no other.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    rows = docs.select("doc_id", text.alias("text"))
    stays = F.max("doc_id") if keep == "largest" else F.min("doc_id")
    groups = (rows.groupBy(content_hash(F.col("text")).alias("hash"), "text")
              .agg(stays.alias("keep_id"), F.count("*").alias("group_size"))
              .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    keys = rows.select("doc_id", content_hash(F.col("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    return keys.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
