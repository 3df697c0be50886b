"""Drawing documents towards a target, and toxicity scores."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from soukflow.llm import span_resampling, toxicity

DOCS = "doc_id long, text string, score string, kind string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _docs(spark, rows):
    return spark.createDataFrame([(*row, "own", "own") for row in rows], DOCS)


def _plain_features(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    spans = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(span.encode()) % 10_000 for span in spans]


def test_draws_equal_a_plain_count(spark):
    rng = random.Random(1)
    words = ["One", "two,", "DREI", "viér", "f-nf", "6", "Äh", "..."]
    texts = [None, "", " .,- ", "one", "One  TWO", "a b 中文 c", "long " * 50_000]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(150)]
    rows = list(enumerate(texts)) + [(20, texts[20]), (21, "other words under the same id " * 5)]
    target = ["one two drei", None, "6 6 6", "äh"]
    drawn = span_resampling.resample_towards(
        _docs(spark, rows), spark.createDataFrame([(t,) for t in target], "text string")
    )
    of_all = Counter(b for _, text in rows for b in _plain_features(text)[1])
    of_target = Counter(b for text in target for b in _plain_features(text)[1])
    total_all, total_target = sum(of_all.values()) + 10_000, sum(of_target.values()) + 10_000
    expected = []
    for doc_id, text in rows:
        n_words, features = _plain_features(text)
        weight = sum(
            math.floor(1000 * math.log((of_target[b] + 1) * total_all / ((of_all[b] + 1) * total_target)))
            for b in features
        )
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append([n_words < 20, -score, doc_id, weight, len(features)])
    expected.sort()
    n_drawn = 5 * sum(not short for short, *_ in expected) // 100
    plain = [(d, n, w, -s, k + 1 if k < n_drawn else None) for k, (_, s, d, w, n) in enumerate(expected)]
    assert n_drawn > 3 and Counter(plain) == Counter(map(tuple, drawn.collect()))


def test_nothing_to_draw_from(spark):
    empty, no_target = _docs(spark, []), spark.createDataFrame([], "text string")
    assert span_resampling.resample_towards(empty, no_target).count() == 0
    (row,) = span_resampling.resample_towards(_docs(spark, [(None, "word " * 30)]), no_target).collect()
    assert (row.doc_id, row.n_features, row.score, row.rank) == (None, 87, None, None)


def _made_up_texts(n, seed):
    """Made-up texts of which every sixth has a made-up slur, in a form of its own."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.choice([5, 40, 400]))
        if i % 6 == 0:
            text.insert(rng.randrange(len(text)), "zorgl" + "".join(rng.choices("abcdefgh", k=rng.randint(1, 3))))
        rows.append((i, " ".join(text)))
    return rows


def test_toxic_texts_are_found_without_harmless_examples(spark):
    rows = _made_up_texts(900, 3)
    labels = [(i, int(i % 6 == 0)) for i in range(0, 600, 2)] + [(0, 1), (None, 1), (4, None), (10**6, 1)]
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    classifier = toxicity.learn_classifier(_docs(spark, rows[:600]), table)
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(_docs(spark, rows), classifier).collect()}
    held_out = range(600, 900)
    is_right = [(found[i] >= toxicity.TOXIC_FROM) == (i % 6 == 0) for i in held_out]
    assert sum(is_right) >= 0.97 * len(is_right)
    confirmed_only = toxicity.learn_classifier(_docs(spark, rows[:600]), table.filter("toxic = 1"), prior=1 / 6)
    assert sum((confirmed_only.score(rows[i][1]) >= 0.7) == (i % 6 == 0) for i in held_out) >= 0.97 * len(is_right)
    odd = [(None, "zorgla"), (1, None), (1, ""), (2, "?!"), (3, "zorglab " * 100_000)]
    scores = [r.score for r in toxicity.score_toxicity(_docs(spark, odd), classifier).collect()]
    assert scores[0] == scores[4] or min(scores[0], scores[4]) >= 0.7
    assert scores[1] == scores[2] == scores[3] < 0.7


def test_without_confirmed_texts_nothing_is_toxic(spark):
    for labels in ([], [(1, 0)]):
        table = spark.createDataFrame(labels, "doc_id long, toxic int")
        classifier = toxicity.learn_classifier(_docs(spark, [(1, "some text")]), table)
        assert classifier.score("some text") < 0.01
    assert toxicity.score_toxicity(_docs(spark, []), classifier).count() == 0


def test_slope_lowers_the_risk():
    texts = [toxicity.text_features(text) for _, text in _made_up_texts(300, 5)]
    classifier = toxicity.fit(texts[::6], texts, 1 / 6)
    margins = np.array([classifier.weights[t].sum() + classifier.bias for t in texts])
    risk = np.logaddexp(0, -margins[::6]).mean() / 6
    risk += max(0, np.logaddexp(0, margins).mean() - np.logaddexp(0, margins[::6]).mean() / 6)
    untrained = math.log(2)
    assert risk < untrained / 4
