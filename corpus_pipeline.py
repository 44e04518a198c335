"""Training corpus pipeline: quality, near duplicates, benchmark leaks, personal data, source mix.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the side tables. Every stage but the last returns the columns of ``documents``. Each result is
written as Parquet to the shared checkpoint folder and read again, so a lost executor never
costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrips.llm import decontamination, mixing, pii, quality, simhash
from geotrips.llm.common import hash_fold, read
from geotrips.llm.queries import HELD_OUT_FOLD, LABEL_FOLDS, QUALITY_THRESHOLD
from geotrips.session import workspace

SHINGLE_WORDS = 3


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read(spark, folder, "labels").where(hash_fold(F.col("doc_id"), LABEL_FOLDS) != HELD_OUT_FOLD)
    return quality.keep(docs, quality.train(docs, labels), QUALITY_THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=SHINGLE_WORDS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat a benchmark item."""
    return decontamination.drop_leaks(docs, read(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many words of each document the mix takes, for the sources to meet their weights."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; the result says what the mix takes of each document left."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = workspace(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
