"""Corpus jobs: each takes a Spark session and the folder of the source tables and returns its result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import extraction, group_packing, licenses, mixing, near_copies, packing, pseudonyms, ranking, repetition, resampling, training_order, vector_codes
from tallyhouse.llm.storage import with_total
from tallyhouse.llm.tokens import read_vocabulary

VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50_256}


def corpus_vocabulary(spark: SparkSession) -> bytes:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its repetition counts and whether the quality rules keep it."""
    judged = repetition.judged(repetition.repetition_measures(_table(spark, folder, "documents")))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces packed into training sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), corpus_vocabulary(spark), SPECIAL_TOKENS)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key in spark.tallyhouse.pseudonym.key; without one, pseudonyms can be undone by anyone who has this code."""
    return spark.conf.get("spark.tallyhouse.pseudonym.key", "not-a-secret").encode()


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymised(_table(spark, folder, "documents"), pseudonym_key(spark))


DOMAIN_SHARES = {"clean": 0.98, "junk": 0.01, "toxic": 0.01}
"""Target shares of tokens by the domains that the labels tell apart."""


def labelled_domains(labels: DataFrame) -> DataFrame:
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how often to use it so that clean, junk and toxic text get their shares of the tokens."""
    return mixing.mix(_table(spark, folder, "documents"), labelled_domains(_table(spark, folder, "labels")), DOMAIN_SHARES)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its number of shingles and the smallest document that links of near-equal text lead to."""
    return near_copies.linked_groups(_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its licence phrases and the labels of phrases and notices found in it."""
    found = licenses.license_spans(_table(spark, folder, "documents"))
    starts = F.transform("phrases", lambda x: x["start"])
    base = F.transform("phrases", lambda x: x["label"])
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    score = F.greatest(F.when(F.size("phrases") > 0, 1.0).otherwise(0.0), F.coalesce(F.array_max(F.transform("spans", lambda x: x["covered"])), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.transform("spans", lambda x: x["label"]))).alias("labels"), score.alias("score"), "spans",
    )


def training_order_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in a random order for training, read back from the shards that it stores below the warehouse."""
    path = f"{spark.conf.get('spark.sql.warehouse.dir')}/corpus/shards/run={uuid.uuid4().hex}"
    training_order.write_shards(training_order.in_training_order(_table(spark, folder, "documents"), corpus_vocabulary(spark), key=1), path)
    return training_order.read_shards(spark, path)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labels of two thirds of the ids; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").cast("int").alias("label"))
    scored = ranking.ranked(docs, ranking.learn_ranker(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages")
    texts = extraction.with_main_text(pages, extraction.learn_costs(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for every embedding, with its rounding error and that of all vectors with its label."""
    vectors = vector_codes.usable_vectors(_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    books = vector_codes.learn_codebooks(vectors)
    codes = with_total(vector_codes.coded(vectors, books), "label", "error", "label_error")
    return codes.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents with 20 words or more such that their words resemble those of the benchmark texts."""
    drawn = resampling.resampled(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def group_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of up to 2048 tokens that need no padding, in independent groups."""
    return group_packing.pack_groups(_table(spark, folder, "documents"), corpus_vocabulary(spark), SPECIAL_TOKENS)
