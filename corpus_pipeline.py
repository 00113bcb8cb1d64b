"""From raw documents to a training mixture, stage by stage.

Each stage takes the documents that the one before kept and returns them
with the same columns; the last returns the mixture, in which a document
stands once for each time it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludometrics.llm.decontamination import decontaminate
from ludometrics.llm.mixing import mixed_texts
from ludometrics.llm.near_duplicates import remove_near_duplicates
from ludometrics.llm.queries import TOXIC, scored_for_toxicity
from ludometrics.llm.repeated_passages import remove_repeated_passages
from ludometrics.session import join, new_run_dir
from ludometrics.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date after texts were cut."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    scored = scored_for_toxicity(docs, read_table(spark, data_dir, "labels"))
    return scored.where(F.col("toxicity") < TOXIC).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return remove_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _measured(remove_repeated_passages(docs))


def without_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _measured(mixed_texts(docs))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_documents),
    ("source mixture", mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written, so a lost executor costs one stage."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
