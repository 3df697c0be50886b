"""SimHash groups, repeated lines and benchmark passages, each against a plain brute-force version."""

import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from soukflow.llm import decontamination, line_windows, simhash
from soukflow.llm.fm_index import FMIndex
from soukflow.llm.words import plain_words

DOCS = "doc_id long, text string"


def _made_up_words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") + rng.choice("xyz") * rng.randint(1, 3) for _ in range(n)]


def _plain_fingerprint(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs_comparison(spark):
    base = _made_up_words(1, 400)
    texts = [None, "", "  \t", "One", "one two", " ".join(base), " ".join(base), "x" * 100_000]
    for i in range(40):
        changed = list(base)
        changed[i * 7] = f"changed{i}"
        texts.append(" ".join(changed))
    texts += [" ".join(_made_up_words(seed, 60)) for seed in range(2, 12)]
    rows = list(enumerate(texts)) + [(5, " ".join(base)), (None, "one two")]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    prints = {i: _plain_fingerprint(t) for i, t in enumerate(texts)}
    root = dict.fromkeys(prints)
    for i in prints:
        if root[i] is None:
            todo, root[i] = [i], i
            while todo:
                a = todo.pop()
                for b in prints:
                    if root[b] is None and (prints[a] ^ prints[b]).bit_count() <= 2:
                        root[b] = i
                        todo.append(b)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", root[row.doc_id])
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, DOCS))
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(root.values()))
    assert kept.filter("doc_id is null").count() == 1


def test_segment_tables_find_every_pair_within_the_distance(spark):
    rng = random.Random(9)
    prints = {0, (1 << 64) - 1}
    for centre in (rng.getrandbits(64) for _ in range(4)):
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(150)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    nodes = spark.createDataFrame([(p,) for p in signed], "bits long")
    for max_bits, segments in ((0, 4), (1, 4), (2, 4), (2, 3), (2, 1)):
        found = {frozenset(row) for row in simhash.linked_fingerprints(nodes, max_bits, segments).collect()}
        pairs = ((a, b) for i, a in enumerate(signed) for b in signed[:i])
        assert found == {frozenset(p) for p in pairs if ((p[0] ^ p[1]) & ((1 << 64) - 1)).bit_count() <= max_bits}


def test_near_duplicates_of_nothing(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_lines_keep_their_first_place(spark):
    passage = "first line\nsecond line\nthird line\nfourth line"
    rows = [
        (1, f"own start\n{passage}\nown end"),
        (2, f"other start\n\n{passage.replace('second line', '  second   line ')}\nother end"),
        (3, passage),
        (4, "second line\nthird line"),
        (5, None),
        (6, ""),
        (7, "again\nand\nagain\nagain\nand\nagain"),
        (None, passage),
        (1, f"own start\n{passage}\nown end"),
    ]
    docs = spark.createDataFrame([(*row, "kept") for row in rows], DOCS + ", removed string")
    found = {r.doc_id: (r.n_lines, r.removed, r.text) for r in line_windows.dedup_lines(docs).collect()}
    assert found[1] == (6, [], rows[0][1])
    assert found[2] == (7, [2, 3, 4, 5], "other start\n\nother end")
    assert found[3] == (4, [0, 1, 2, 3], "")
    assert found[4] == (2, [], rows[3][1])
    assert found[5] == (0, [], None)
    assert found[6] == (1, [], "")
    assert found[7] == (6, [3, 4, 5], "again\nand\nagain")
    cleaned = line_windows.remove_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    texts = [(r.doc_id, r.text) for r in cleaned.collect()]
    assert (3, "") not in texts and (6, "") in texts and (None, passage) in texts and len(texts) == 8


def test_repeated_windows_equal_a_plain_comparison(spark):
    rng = random.Random(5)
    lines = [" ".join(_made_up_words(seed, rng.choice([2, 8, 45]))) for seed in range(30)]
    rows = [(doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for doc_id in rng.choices(range(25), k=40)]
    rows += [rows[0], (3, None), (4, "")]
    places = {}
    for doc_id, text in dict.fromkeys(rows):
        found = text.split("\n") if text else []
        for at in range(len(found)):
            for size in range(1, min(3, len(found) - at) + 1):
                if size == 3 or sum(len(line.split()) for line in found[at : at + size]) >= 40:
                    places.setdefault(tuple(found[at : at + size]), []).append((doc_id, text, at, size))
    version = dict(spark.createDataFrame(rows, DOCS).select("text", line_windows.text_version(F.col("text"))).collect())
    expected = {}
    for same in places.values():
        for doc_id, text, at, size in sorted(same, key=lambda p: (p[0], version[p[1]], p[2]))[1:]:
            expected.setdefault((doc_id, version[text]), set()).update(range(at, at + size))
    found = line_windows.repeated_pieces(spark.createDataFrame(rows, DOCS)).collect()
    assert len(expected) > 5 and {(r.doc_id, r.version): set(r.repeated) for r in found} == expected


def test_different_texts_under_one_id_are_both_kept(spark):
    passage = "first line\nsecond line\nthird line"
    own = "quite another text\nof three lines\nthat nobody repeats"
    rows = [(1, passage, "a"), (2, passage, "b"), (2, own, "c"), (2, own, "c")]
    docs = spark.createDataFrame(rows, DOCS + ", version string")
    left = sorted(tuple(r) for r in line_windows.remove_repeated_lines(docs).collect())
    assert left == [rows[0], rows[2], rows[3]]
    assert sorted(tuple(r) for r in simhash.keep_one_per_group(docs).collect()) == [rows[0], rows[2]]


def test_long_passages_within_lines_are_removed(spark):
    words = _made_up_words(6, 90)
    sentences = [" ".join(words[k : k + 15]) + "." for k in range(0, 45, 15)]
    long_sentence = " ".join(words[45:]) + "."
    rows = [
        (1, f"Own start. {' '.join(sentences)} Own end.\n{long_sentence}"),
        (2, f"  Other start. {' '.join(sentences)} Other end.\nlast line"),
        (3, f"{'  '.join(sentences)} Third end."),
        (4, f"Short. {sentences[0]} {sentences[1]} Rest."),
        (5, f"{long_sentence}\nnew"),
    ]
    found = {r.doc_id: r for r in line_windows.dedup_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[1].text == rows[0][1] and found[4].text == rows[3][1]
    assert (found[2].text, found[2].removed, found[2].shortened) == ("  Other start. Other end.\nlast line", [], [0])
    assert (found[3].text, found[3].shortened) == ("Third end.", [0])
    assert (found[5].text, found[5].removed, found[5].shortened) == ("new", [0], [])


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(0)
    for _ in range(200):
        symbols = rng.integers(0, 4, rng.integers(1, 60))
        index = FMIndex(symbols)
        for width in (1, 2, 4):
            patterns = np.unique(rng.integers(1, 5, (6, width)), axis=0)
            which, at = index.occurrences(patterns)
            expected = [
                (row, start)
                for row, pattern in enumerate(patterns.tolist())
                for start in range(len(symbols) - width + 1)
                if symbols[start : start + width].tolist() == pattern
            ]
            assert sorted(zip(which.tolist(), at.tolist(), strict=True)) == expected


def test_contamination_equals_window_comparison(spark):
    item = " ".join(_made_up_words(3, 25))
    items = [(1, item), (2, "Short item, here"), (3, None), (4, "..."), (12, item), (1, item)]
    words = item.split()
    texts = [
        None,
        "",
        "!?",
        f"Before: {item.upper()} -- after.",
        " ".join(words[:9]),
        " ".join(words[5:15]) + " x " + " ".join(words[12:25]),
        "a short, item... HERE is cut",
        item,
        " ".join(_made_up_words(4, 30_000)) + " " + item,
    ]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], DOCS + ", findings string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (decontamination.BLOCK_BYTES, 40):
        found = decontamination.with_findings(docs, benchmark, "found", 10, block_bytes).select("doc_id", "found.*")
        for row in found.collect():
            own, hit, of = plain_words(texts[row.doc_id]), set(), set()
            for item_id, text in items:
                other = plain_words(text)
                width = min(10, len(other))
                windows = {tuple(other[k : k + width]) for k in range(len(other) - width + 1)} if width else set()
                for start in range(len(own) - width + 1 if windows else 0):
                    if tuple(own[start : start + width]) in windows:
                        hit.update(range(start, start + width))
                        of.add(str(item_id))
            assert row.n_words == len(own)
            assert [i for s in row.spans for i in range(s["first"], s["last"] + 1)] == sorted(hit)
            assert row["items"] == sorted(of)
    cleaned = decontamination.remove_contamination(docs, benchmark)
    assert cleaned.columns == docs.columns
    texts_left = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts_left[3] == "Before:  -- after." and texts_left[6] == "a  is cut"
    assert 7 not in texts_left and texts_left[4] == texts[4] and texts_left[0] is None and texts_left[2] == "!?"


def test_empty_benchmark_finds_nothing(spark):
    docs = spark.createDataFrame([(1, "some words")], DOCS)
    report = decontamination.contamination_report(docs, spark.createDataFrame([], "item_id long, text string"))
    assert report.first().spans == []


def test_cutting_passages_takes_one_python_step(spark):
    passage = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, passage), (2, f"Own words.\n{passage}")], DOCS)
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    clean = decontamination.remove_contamination(docs, benchmark)
    lines = line_windows.remove_repeated_lines(docs)
    for left, text in ((clean, "Own words.\n"), (lines, "Own words.")):
        assert text in [row.text for row in left.collect()]
        plan = left._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
        assert plan.count("MapInArrow") + plan.count("ArrowEvalPython") == 1
