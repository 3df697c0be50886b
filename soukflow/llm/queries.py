"""The training-data jobs over a folder of tables; each takes ``(spark, tables_dir)``.

They read the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``),
``benchmark`` (``item_id``, ``text``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings``
(``vec_id``, ``embedding``), whole, and state the results of the operators of
this package in plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soukflow.llm import (
    decontamination,
    importance,
    interpolated_lm,
    language_id,
    license_scan,
    line_windows,
    packing,
    simhash,
    span_resampling,
    toxicity,
    url_trust,
    vector_search,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn towards the good ones among ``labels``; one row per document kept."""
    return importance.select_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    found = decontamination.contamination_report(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), with_ids=False)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the lines that repeat an earlier passage."""
    return line_windows.dedup_lines(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled documents."""
    return language_id.identify_languages(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's host, path, fitting rule and verdict."""
    return url_trust.judge_urls(_table(spark, tables_dir, "pages"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences each document names; ``score`` is the share of its words in licence wording."""
    found = license_scan.scan_licenses(_table(spark, tables_dir, "documents"))
    phrases = F.filter("matches", lambda m: m["is_phrase"])
    starts = F.transform(phrases, lambda m: m["first"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.try_divide("n_covered", "n_words"), F.lit(0.0)).alias("score"),
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability by a model of six sevenths of the documents."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7))
    part = (
        F.when(fold == 0, interpolated_lm.DELETED)
        .when(fold.isNull() | (fold == 2), interpolated_lm.UNSEEN)
        .otherwise(interpolated_lm.LEARNED)
    )
    scores = interpolated_lm.score_texts(_table(spark, tables_dir, "documents"), part)
    return scores.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), *scores.columns[1:])


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return vector_search.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's importance weight towards the benchmark's texts, and its rank if it is drawn."""
    return span_resampling.resample_towards(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learned from two thirds of the labels; the other documents are held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
    classifier = toxicity.learn_classifier(
        docs.filter(~held_out), _table(spark, tables_dir, "labels").filter(~held_out)
    )
    is_toxic = F.col("score") >= toxicity.TOXIC_FROM
    return toxicity.score_toxicity(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", is_toxic.cast("int").alias("predicted")
    )
