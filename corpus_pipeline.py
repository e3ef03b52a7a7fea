"""From raw documents to training shards, in five stored stages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.llm import decontamination, language_id, mixing, sharding, simhash
from ledgerlift.session import work_path

#: A document needs this posterior for its likeliest language.
LEAST_LANGUAGE_SCORE = 0.5
#: Target shares of good, poor and toxic text, as multiples of the shares that there are.
BOOSTS = {"good": 1.25, "poor": 1.0, "toxic": 1.0}


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in a language that the corpus's own labels teach."""
    model = language_id.fit_language_model(docs.select("doc_id", "text", "lang"))
    found = language_id.identify_languages(docs, model)
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints lie close together."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat too much of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents until good text has its target share; every document stays at least once."""
    labelled = mixing.labelled_domains(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return mixing.repeat_by_rate(mixing.mix(docs, mixing.fit_domains(labelled), BOOSTS, least=1.0, relative=True))


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give each document a shard; the shards are near equal in bytes."""
    return sharding.with_shards(docs, sharding.new_map_path(spark))


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("domain mixing", mix_domains),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
