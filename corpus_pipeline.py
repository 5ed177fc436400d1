"""Turns raw documents into packed training sequences, stage by stage.

STAGES lists (name, function). Each function takes a Spark session, the documents
that its predecessor kept and the folder of the source tables. All but the last
return the columns of documents, extra ones included, whatever their names.

Documents are told apart by doc_id. Rows without one are left out by the first
stage, and of several rows with the same doc_id one stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import jobs, mixing, near_copies, packing, pseudonyms, repetition


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the repetition rules reject."""
    judged = repetition.judged(repetition.repetition_measures(docs))
    return docs.join(judged.filter("kept").select("doc_id").distinct(), "doc_id", "left_semi")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by near-equal text, keep the one with the smallest id."""
    kept = near_copies.linked_groups(docs).filter(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.dropDuplicates(["doc_id"]).join(kept, "doc_id", "left_semi")


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    named = docs.toDF(*(c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)))
    replaced = pseudonyms.pseudonymised(named, jobs.pseudonym_key(spark)).drop("pseudonyms_found").toDF(*docs.columns)
    return replaced.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else replaced


def target_shares(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that clean, junk and toxic text get their target shares of the tokens; scarce ones are repeated."""
    labels = jobs.labelled_domains(spark.read.parquet(f"{folder}/labels.parquet"))
    uses = F.explode(F.sequence(F.lit(1), F.col("uses")))
    drawn = mixing.mix(docs, labels, jobs.DOMAIN_SHARES).filter("chosen").select("doc_id", uses).select("doc_id")
    return docs.join(drawn, "doc_id").select(*(docs[c] for c in docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, jobs.corpus_vocabulary(spark), jobs.SPECIAL_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", one_of_each_group),
    ("personal data", personal_data),
    ("target shares", target_shares),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table. Each result is stored below the warehouse and read back."""
    store = f"{spark.conf.get('spark.sql.warehouse.dir')}/corpus/run={uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{store}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
