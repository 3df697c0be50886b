"""The dataset manifest against a tree built plainly in memory."""

import hashlib

from pyspark.sql import functions as F

from soukflow.llm.merkle_manifest import dataset_manifest
from soukflow.llm.ordering import with_position

DOCS = "doc_id long, source string, lang string, n_chars long, text string, size string, tree string"


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _plain_tree(leaves):
    """The root, and each leaf's list of (digests before, digests after), upwards."""
    proofs = [[] for _ in leaves]
    nodes = [(digest, [i]) for i, digest in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for k, (_, below) in enumerate(run):
                sides = ("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :]))
                for leaf in below:
                    proofs[leaf].append(sides)
            above.append((_digest("".join(d for d, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0], proofs


def _check(spark, rows, changed):
    docs = spark.createDataFrame([(*row, "own", "own") for row in rows], DOCS)
    found_text = F.when(F.col("doc_id").isin(list(changed)), F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = dataset_manifest(docs, found_text).collect()
    by_lang = {}
    for row in rows:
        new = (*row[:4], row[4] + "!") if row[0] in changed and row[4] is not None else row
        by_lang.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, _leaf(*row), _leaf(*new)))
    order = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _plain_tree([leaf for _, _, leaf, _ in sorted(by_lang[lang])]) for lang in order}
    root, upper = _plain_tree([trees[lang][0] for lang in order])
    expected = []
    for lang, above in zip(order, upper, strict=True):
        for (has_id, doc_id, leaf, digest), proof in zip(sorted(by_lang[lang]), trees[lang][1], strict=True):
            for before, after in proof + above:
                digest = _digest(before + digest + after)
            expected.append((doc_id if has_id else None, leaf, trees[lang][0], root, proof + above, digest))
    assert sorted(map(str, expected)) == sorted(
        str((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof], r.folded_root)) for r in found
    )
    return found


def test_manifest_equals_a_plain_tree(spark):
    rows = [(i, "web", "en", i, f"Text {i}") for i in range(75)]  # 10 parents, the last with three leaves
    rows += [(i, None, "de", None, "größe") for i in range(100, 109)]  # a parent with one leaf
    rows += [(200, "", None, 0, None), (201, "web", "é", 3, ""), (None, "web", "en", 1, "no id")]
    rows += [(7, "web", "en", 7, "Text 7"), (7, "web", "en", 7, "another text"), (5000, "x", "zz", 1, "y" * 300_000)]
    found = _check(spark, rows, {3, 104, 200, 201})
    assert {r.doc_id for r in found if r.folded_root != r.root} == {3, 104, 201}


def test_manifest_of_one_row_and_of_none(spark):
    (only,) = _check(spark, [(1, "web", "en", 4, "text")], set())
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof == []
    assert dataset_manifest(spark.createDataFrame([], DOCS)).count() == 0


def test_positions_follow_the_order(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("value"), F.lit(1).alias("same"))
    found = with_position(rows.repartition(13), F.desc("same"), F.asc("value")).collect()
    assert sorted(r.position for r in found) == list(range(5000)) and all(r.position == r.value for r in found)
