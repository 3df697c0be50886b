"""Packing keeps every token once, under every capacity."""

import gc
import os
import random
import weakref

import numpy as np
from tokenizers import Tokenizer

from soukflow.llm.packing import Capacity, best_fit, pack_documents
from soukflow.llm.token_ids import WordTokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_cached_ids_equal_the_tokenizers_own():
    texts = ["", "Σίσυφος ΣΑΣ İstanbul", "a\u0301 éÉ", "x<|endoftext|>y", "don't I'LL it's", "\x1c\x1d a\x85b\xa0c", "123 4५६"]
    texts += ["ﬁ ǅ ß ẞ", "日本語 テスト ｶﾞ", "a\x00b", "😀👨‍👩‍👧 ok", "\u180e x\u180ey", "_a_b", "Ⅷ ²"]
    words, own = WordTokenizer(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for text in texts:
        assert words.ids(text).tolist() == own.encode(text, add_special_tokens=False).ids


def test_a_dropped_tokenizer_frees_its_ids_at_once():
    words = WordTokenizer(VOCABULARY)
    assert len(words.ids("some words to look up")) > 0
    held = weakref.ref(words)
    gc.disable()
    try:
        del words
        assert held() is None
    finally:
        gc.enable()


def test_best_fit_respects_every_capacity():
    lengths = np.array([random.Random(i).randint(1, 100) for i in range(500)])
    for rule in ("norm", "dot"):
        capacity = Capacity(100, documents=4, attention=6000, weights=(1, 0.2, 0.5), choose_by=rule)
        sequence, _ = best_fit(lengths, capacity)
        tokens, cost = np.bincount(sequence, lengths), np.bincount(sequence, lengths**2)
        alone = np.bincount(sequence) == 1
        assert tokens.max() <= 100 and np.bincount(sequence).max() <= 4 and (cost[~alone] <= 6000).all()


def test_packed_pieces_are_a_round_trip(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["alpha", "beta,", "Gamma"], k=rng.randint(0, 300))) for _ in range(200)]
    texts += [None, "", "word " * 5000]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    pieces = pack_documents(docs, VOCABULARY).collect()
    sequences, ids = {}, {}
    for row in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        assert row.length == len(row.token_ids) <= 2048
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        ids.setdefault(row.doc_id, []).extend(row.token_ids)
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    own = Tokenizer.from_file(VOCABULARY)
    for doc_id, text in enumerate(texts[1:], 1):
        assert ids[doc_id] == own.encode(text or "", add_special_tokens=False).ids + [0]
    assert len(sequences) <= 1.05 * sum(r.length for r in pieces) / 2048 + 8


def test_packing_nothing(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0


def test_file_layout_changes_no_sequence(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["one", "two,", "three"], k=rng.choice([3, 200, 900, 1500]))) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    few, many = (
        {tuple(r) for r in pack_documents(docs.repartition(n), VOCABULARY, with_ids=False).collect()} for n in (1, 40)
    )
    assert few == many
    lengths = [r[3] for r in few]
    least = max(sum(lengths) / 2048, sum(n > 1024 for n in lengths))
    assert len({r[5] for r in few}) <= 1.02 * least + 1
