"""A Merkle manifest of a dataset: one root hash, and for each row the proof that it belongs to it.

Rows are leaves.  Each partition value (a language, say) has a tree over its
rows in order of their id, and the trees' roots have a tree of their own.
``FAN`` consecutive nodes have one parent, the last ones maybe fewer.

Nodes carry nested-interval labels: the range of leaf ranks that they cover.
Levels are built upwards by grouping on ranges of ``FAN`` times the width.  On
the way down, each level is joined to the one above in buckets of equal range,
where the parent is the node whose interval contains the child's; its other
parts, the parent's interval less the child's own, are the child's siblings.
No group or join key ever holds more than ``FAN`` nodes, however large a tree is.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soukflow.llm.ordering import with_position
from soukflow.session import cut_lineage

FAN = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEP = "struct<before: string, after: string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and itself, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    parts = [
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts
    ]
    return F.sha2(F.concat(*parts), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes of ``level`` above those of the level below."""
    parts = F.sort_array(F.collect_list(F.struct("low", "high", "digest")))
    bucket = F.floor(F.col("low") / F.lit(FAN**level)).alias("bucket")
    return nodes.groupBy("tree", "size", bucket).agg(parts.alias("parts")).select(
        "tree",
        "size",
        F.col("parts")[0]["low"].alias("low"),
        F.element_at("parts", -1)["high"].alias("high"),
        F.sha2(_joined(F.col("parts")), 256).alias("digest"),
        "parts",
    )


def _below(nodes: DataFrame, above: DataFrame, level: int) -> DataFrame:
    """``nodes`` of ``level`` with the proof of their parent ``above``, their own siblings put first."""
    width = F.lit(FAN ** (level + 1))
    parent = above.select(
        F.col("tree").alias("in_tree"),
        F.floor(F.col("low") / width).alias("bucket"),
        F.col("low").alias("from"),
        F.col("high").alias("to"),
        F.col("parts").alias("siblings"),
        F.col("proof").alias("higher"),
        "subroot",
        "root",
    )
    contained = (F.col("from") <= F.col("low")) & (F.col("high") <= F.col("to"))
    in_bucket = (F.col("tree") == F.col("in_tree")) & (F.floor(F.col("low") / width) == F.col("bucket"))
    before = F.filter("siblings", lambda other: other["high"] <= F.col("low"))
    after = F.filter("siblings", lambda other: other["low"] >= F.col("high"))
    step = F.struct(_joined(before).alias("before"), _joined(after).alias("after"))
    return nodes.join(parent, in_bucket & contained).select(
        *nodes.columns, F.concat(F.array(step), F.col("higher")).alias("proof"), "subroot", "root"
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and the levels above them.  A tree ends at the level where one node covers it."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels = [leaves]
    while FAN ** (len(levels) - 1) < largest:
        level = len(levels)
        levels.append(cut_lineage(_parents(levels[-1].filter(F.col("size") > FAN ** (level - 1)), level)))
    return levels


def _top(levels: list[DataFrame]) -> DataFrame:
    """``(tree, digest)`` of the one node that is left of each tree."""
    tops = [nodes.filter(F.col("size") <= FAN**level).select("tree", "digest") for level, nodes in enumerate(levels)]
    found = tops[0]
    for more in tops[1:]:
        found = found.union(more)
    return found


def _prove(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with their ``proof`` up to the root; ``roots`` has that of each tree's own root."""
    above = None
    for level in reversed(range(len(levels))):
        is_root = F.col("size") <= FAN**level
        found = levels[level].filter(is_root).join(roots, "tree")
        if above is not None:
            found = found.unionByName(_below(levels[level].filter(~is_root), above, level))
        above = cut_lineage(found) if level else found
    return above


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` in trees by language, each with its rank's interval and the number of leaves of its tree.

    A tree is named by its first leaf's place among all, so trees are in the order of their languages.
    """
    order = F.asc_nulls_first("lang"), F.asc_nulls_first("doc_id"), F.asc("digest"), F.asc("found")
    placed = with_position(leaves, *order)
    trees = placed.groupBy(F.col("lang").alias("of")).agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size"))
    rank = F.col("position") - F.col("tree")
    return placed.join(trees, F.col("lang").eqNullSafe(F.col("of"))).select(
        "tree", "size", rank.alias("low"), (rank + 1).alias("high"), "digest", "doc_id", "found"
    )


def dataset_manifest(docs: DataFrame, found_text: Column | None = None) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof, folded_root)``, one row per row of ``docs``.

    A leaf is the digest of the row's ``FIELDS``, a tree's root that of its
    language's rows, and ``root`` that of the languages' roots in bytewise
    order, null first.  ``proof`` lists, from the leaf upwards, the joined
    digests of the siblings ``before`` and ``after``.  ``folded_root`` is what
    the root would be with ``found_text``, the text as it is found now; it
    equals ``root`` only if nothing changed.  By default it is the text itself.

    Nulls have a digest of their own.  Rows that repeat a ``doc_id`` are leaves
    each, in order of their digests.  An empty table has no rows and no root.
    """
    others = [F.col(name) for name in FIELDS[:-1]]
    leaf = row_digest(*others, F.col(FIELDS[-1]))
    found = leaf if found_text is None else row_digest(*others, found_text)
    named = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), leaf.alias("digest"), found.alias("found"))
    levels = _levels(cut_lineage(_ranked(cut_lineage(named))))

    subroots = with_position(cut_lineage(_top(levels)), F.asc("tree")).withColumnRenamed("tree", "of_tree")
    upper = _levels(
        subroots.select(
            F.lit(0).alias("tree"),
            F.lit(subroots.count()).alias("size"),
            F.col("position").alias("low"),
            (F.col("position") + 1).alias("high"),
            "digest",
            "of_tree",
        )
    )
    no_steps = F.array().cast(f"array<{_STEP}>").alias("proof")
    root = _top(upper).select("tree", no_steps, F.lit("").alias("subroot"), F.col("digest").alias("root"))
    roots = _prove(upper, root).select(
        F.col("of_tree").alias("tree"), "proof", F.col("digest").alias("subroot"), "root"
    )
    up = F.aggregate(
        "proof", F.col("found"), lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256)
    )
    return _prove(levels, cut_lineage(roots)).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", up.alias("folded_root")
    )
