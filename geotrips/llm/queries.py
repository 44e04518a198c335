"""Named corpus queries: each takes a session and a folder of tables and returns one table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrips.llm import (
    decontamination,
    language_model,
    languages,
    mixing,
    permutation_index,
    pii,
    quality,
    simhash,
    spelling,
    token_counts,
    toxicity,
    warc,
    whitening,
)
from geotrips.llm.common import hash_fold, read

#: Folds of the labelled rows and of the texts a language model sees; the one with this number is never learned from.
LABEL_FOLDS, TEXT_FOLDS, HELD_OUT_FOLD = 4, 7, 2
#: Folds of the texts whose language is learned from; this one is not.
LANGUAGE_FOLDS, UNSEEN_LANGUAGE_FOLD = 5, 0
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.7, 0.3


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, span digest, spans and scores."""
    return pii.personal_data_report(read(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with the labelled rows of one fold held out of the training."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = quality.train(documents, labels.where(hash_fold(F.col("doc_id"), LABEL_FOLDS) != HELD_OUT_FOLD))
    return quality.score(documents, model).select(
        "doc_id",
        (hash_fold(F.col("doc_id"), LABEL_FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the training mix takes each document, so that sources meet their target weights."""
    return mixing.mix_sources(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item, the similarity and the place."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the labelled rows of one fold held out of the training."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.train(documents, labels.where(hash_fold(F.col("doc_id"), LABEL_FOLDS) != HELD_OUT_FOLD))
    return toxicity.score(documents, model).select(
        "doc_id",
        (hash_fold(F.col("doc_id"), LABEL_FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; ``tokenizer_dir`` defaults to the TOKENIZER_DIR variable."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(read(spark, folder, "documents"), path)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Word-count and byte-model scores of every document; one fold in seven is not learned from."""
    held_out = hash_fold(F.col("doc_id"), TEXT_FOLDS) == HELD_OUT_FOLD
    scores = language_model.score_texts(read(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return permutation_index.nearest_vectors(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload size, digest and kind of record."""
    records = warc.read_records(warc.archive_pages(read(spark, folder, "pages")), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 directions of largest variance, each at variance one."""
    return whitening.whiten_vectors(read(spark, folder, "embeddings"))


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents with their commoner spelling one letter away, if there is one."""
    return spelling.spelling_variants(read(spark, folder, "documents"))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by profiles; one fold in five is not learned from."""
    documents = read(spark, folder, "documents")
    held_out = hash_fold(F.col("doc_id"), LANGUAGE_FOLDS) == UNSEEN_LANGUAGE_FOLD
    found = languages.predict(documents, languages.train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
