"""One function per corpus job: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    decontamination,
    html_text,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    resampling,
    token_counts,
    toxicity,
    vector_clusters,
)
from .textarrays import when_small


TOXIC = 0.7  # documents with this score or more count as toxic


def _held_out(folds: int, fold: int) -> F.Column:
    """Whether a hash of the id puts a document in the fold kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, of which the smallest id is kept."""
    found = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontamination.benchmark_overlap(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mixture of all sources takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def scored_for_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a ``toxicity`` learned from the labelled ones that aren't held out."""
    known = labels.where(~_held_out(3, 1)).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(when_small(known), "doc_id"))
    return toxicity.score_toxicity(docs, model)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; every third, by a hash of its id, is held out of learning."""
    scored = scored_for_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    predicted = (F.col("toxicity") >= TOXIC).cast("int")
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is worth keeping."""
    judged = quality.quality_rules(read_table(spark, data_dir, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "removed_words")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    found = html_text.extract_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document under the unigram vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.with_token_counts(read_table(spark, data_dir, "documents"), vocabulary).select("doc_id", "n_tokens")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of each document for the benchmark texts, and the ranks of the tenth that is drawn."""
    model, scored = resampling.fit_resampler(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return resampling.ranked_draw(model, scored).select("doc_id", "n_features", "weight", "score", "rank")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts and digest of what strict patterns find, and all spans."""
    found, _ = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(spans: F.Column) -> F.Column:
        names = F.array(*[F.lit(kind) for kind in personal_data.KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> F.Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("spans", lambda s: s["base"])
    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each embedding, its squared distance to the centroid, and the sums of these distances."""
    assigned, centroids = vector_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    assigned = assigned.checkpoint()
    sums = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(number, sums.get(number, 0), sum(sums.values()), digest) for number, digest in enumerate(digests)]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
