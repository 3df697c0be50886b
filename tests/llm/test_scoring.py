"""Language model, licence, language, quality, vector and URL operators on small made-up rows."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from soukflow.llm import importance, interpolated_lm, language_id, license_scan, url_trust, vector_search

DOCS = "doc_id long, text string"


def test_language_model_counts_and_probabilities(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.choices(words, range(30, 0, -1), k=rng.randint(0, 40))) for _ in range(60)]
    texts += [None, "", "never seen before"]
    rows = [(i, t, i % 3 if i < 60 else interpolated_lm.UNSEEN) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS + ", fold int").repartition(3)
    found = {r.doc_id: r for r in interpolated_lm.score_texts(docs, F.col("fold")).collect()}
    tokens = [[*(t or "").split(), None] for t in texts]
    counts = Counter(itertools.chain.from_iterable(tokens[i] for i, _, part in rows if part != interpolated_lm.UNSEEN))
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        row = found[i]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (row.n_tokens, row.train_tokens) == (len(own), total)
        assert row.n_known == sum(counts[w] > 0 for w in own)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_mixture_is_a_probability_distribution():
    rng = np.random.default_rng(1)
    cells = [(int(b), int(p), int(w), 5) for b, p, w in zip(*rng.integers(-20, 2, (3, 50)) * [[-0], [1], [1]], strict=True)]
    weights = interpolated_lm.learn_weights(cells, 100)
    assert np.allclose(weights.sum(axis=1), 1) and (weights > 0).all()


def test_model_predicts_held_out_text_better_than_word_counts(spark):
    sentence = "the quick brown fox jumps over the lazy dog while a cat sleeps".split()
    rows = [(i, " ".join(sentence[i % 5 :] + sentence[: i % 5]), i % 3) for i in range(60)]
    scores = interpolated_lm.score_texts(spark.createDataFrame(rows, DOCS + ", fold int"), F.col("fold"))
    held_out = scores.filter(F.col("doc_id") % 3 == interpolated_lm.UNSEEN).agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > held_out[1]


def test_language_model_without_texts(spark):
    assert interpolated_lm.score_texts(spark.createDataFrame([], DOCS), F.lit(0)).count() == 0


def test_license_templates(spark):
    texts = [
        None,
        "",
        "Released under the MIT License. Also UNDER THE MIT-LICENSE!",
        "Licensed under the Apache License, Version 2.0.",
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, either version 3",
        "Copyright 2020 Some Made Up Name. All rights reserved.",
        "under the mit", "licence: cc by nc",
    ]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    matched = {i: {(m["label"], m["first"], m["end"], m["is_phrase"]) for m in r.matches} for i, r in found.items()}
    assert matched[0] == matched[1] == matched[7] == set()
    assert matched[2] == {("mit", 1, 5, True), ("mit", 6, 10, True)}
    assert matched[3] == {("apache-2", 3, 7, True), ("apache-2", 0, 8, False)}
    assert ("gpl-3", 0, 12, False) in matched[4] and ("gpl-3", 0, 10, False) in matched[5]
    assert ("all-rights-reserved", 0, 9, False) in matched[6]
    assert matched[8] == {("cc-by-nc", 1, 4, True)}
    assert found[3].n_covered == found[3].n_words == 8


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
BSD = f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{ENDORSEMENT}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
GPL = "redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation"


def test_standard_license_notices_and_altered_ones():
    conditions = MIT[MIT.index(", subject to") : MIT.index("THE SOFTWARE IS")]
    cases = [
        (MIT, {"mit"}),
        (MIT.replace(conditions, ". "), set()),
        (BSD, {"bsd"}),
        (BSD.replace(ENDORSEMENT, ""), {"bsd"}),
        (BSD.replace("must retain", "need not retain"), set()),
        (f"{GPL}, either version 3 of the License, or (at your option) any later version.", {"gpl-3"}),
        (f"{GPL}, either version 2 of the License, or (at your option) any later version.", {"gpl-2"}),
        (f"{GPL}; version 2 only.", {"gpl-2"}),
        (f"{GPL}, version 1.", set()),
    ]
    _, found = license_scan.Scanner(license_scan.PHRASES, license_scan.NOTICES).scan([text for text, _ in cases])
    for number, (_, labels) in enumerate(cases):
        assert {label for text, _, _, label, _ in found if text == number} == labels


def test_texts_of_very_many_trigrams_are_summed_in_parts():
    rng = np.random.default_rng(1)
    texts = ["".join(map(chr, (0x4E00 + rng.integers(0, 3000, n)).tolist())) for n in (30_000, 50, 0)]
    grams, of, text = language_id.trigrams(texts)
    assert len(grams) > 20_000
    found = language_id.bundles(grams, of, text, len(texts))
    for row, made_up in enumerate(texts):
        expected = np.zeros(language_id.DIMENSIONS)
        padded = [0, *map(ord, made_up), 0]
        for at in range(len(made_up)):
            letters = np.array([padded[at : at + 3]])
            expected += language_id.trigram_vectors(letters)[0]
        assert (found[row] == expected).all()


def test_languages_are_learned_from_text_only(spark):
    made_up = {"xx": ["katoni", "makuto", "nakito"], "yy": ["strölf", "grünsch", "schtwelm"]}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(made_up[lang], k=8)), lang) for i, lang in enumerate(["xx", "yy"] * 30)]
    rows += [(100, None, "xx"), (101, "12 !?", "yy"), (102, "makuto", None), (103, "漢字かな" * 2000, None)]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:60])
    assert (found[100].lang_pred, found[101].lang_pred, found[102].lang_pred) == ("und", "und", "xx")
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= set(range(60)) | {102}
    assert kept.filter("doc_id in (100, 101)").count() == 0


def test_no_labels_identify_nothing(spark):
    docs = spark.createDataFrame([(1, "text", None)], DOCS + ", lang string")
    assert language_id.identify_languages(docs).first().lang_pred == "und"


def test_resampling_prefers_the_target(spark):
    rng = random.Random(3)
    good, bad = [f"good{i}" for i in range(40)], [f"bad{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=60))) for i in range(400)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(0, 200)], "doc_id long, quality int, toxic int")
    kept = [r.doc_id for r in importance.select_quality(spark.createDataFrame(rows, DOCS), labels).collect()]
    assert len(kept) == 201 and sum(i % 2 for i in kept if i < 900) >= 195


@pytest.mark.parametrize("k", [1, 7, 500, 1000])
def test_kth_largest_is_exact(spark, k):
    values = [round(random.Random(i).gauss(0, 1), 2) for i in range(999)] + [1e6]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    assert importance.kth_largest(rows, "x", k) == sorted(values, reverse=True)[k - 1]


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 20)).tolist()
    vectors[10] = vectors[20] = vectors[30] = vectors[0]
    odd = [None, [], [1.0, float("nan")], [float("inf")], [None, 1.0], [0.5, 0.5]]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = vector_search.nearest(table, F.col("vec_id") % 50 == 0, k=5)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    usable = {i: [math.floor(1024 * x) for x in v] + [0] * (20 - len(v)) for i, v in rows if i < 300 or i in (301, 305)}
    for query in range(0, 301, 50):
        if query in usable:
            scores = [(-sum(a * b for a, b in zip(usable[query], v, strict=True)), i) for i, v in usable.items() if i != query]
            assert got[query] == [(i, -s) for s, i in sorted(scores)[:5]]
    assert 300 not in got


def test_url_rules_and_trust(spark):
    link = '<a href="http://{}/x">'
    rows = [
        (1, "http://Shop.COM/a?b", ""),
        (2, "https://example.com/en/x#y", None),
        (3, "http://www.example.com/en/", ""),
        (4, "http://bad.net/es/1", ""),
        (5, "http://bad.net/de/1", ""),
        (6, "http://bad.net/fr/2", ""),
        (7, "http://friend.org/", link.format("bad.net")),
        (8, "http://clean.org/q", link.format("shop.com")),
        (9, None, link.format("bad.net")),
        (10, "no scheme", ""),
        (11, "a://b://c/d", ""),
        (12, "http://shop.com", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(pages).collect()}
    assert found[1] == ("shop.com", "/a", "com/", "allow")
    assert found[2] == ("example.com", "/en/x", "example.com/en/", "block")
    assert found[3] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert found[4][2:] == ("net/es/", "block") and found[5][2:] == (None, "block")
    assert found[7][2:] == (None, "block") and found[8][2:] == (None, "allow")
    assert found[9] == found[10] == ("", "", None, "allow")
    assert found[11][:2] == ("b:", "//c/d") and found[12][1:] == ("", None, "allow")


def test_distrust_reaches_every_host_that_links_to_a_blocked_one(spark):
    def link(host):
        return f'<a href="http://{host}/x">'

    rows = [(0, "http://bad.net/es/1", "")]
    rows += [(i, f"http://linker{i}.org/", link("bad.net")) for i in range(1, 51)]
    rows += [(100, "http://catalogue.org/", "".join(map(link, ["bad.net", "a.org", "b.org", "c.org"])))]
    rows += [(i, f"http://partly.net/{'es' if i < 203 else 'de'}/{i}", "") for i in range(200, 210)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_trust.judge_urls(pages).collect()}
    assert {found[i] for i in range(1, 51)} == {"block"}
    assert found[100] == found[209] == "allow"
