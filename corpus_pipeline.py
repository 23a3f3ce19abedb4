"""From raw documents to a training corpus: quality rules, near-duplicate removal, benchmark
decontamination, mixing of sources and sharding.

Each stage reads what its predecessor wrote. A stage takes (spark, docs, folder), where `folder`
has the tables of the corpus, and returns documents: doc_id, text, lang, source, n_chars. The
last returns them with their shard and slot. Rows without a doc_id and repeated rows pass
through every stage; near-duplicate removal keeps one of equal rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions import dimension
from lotwise.llm.decontamination import cut_passages
from lotwise.llm.mixing import mix_documents
from lotwise.llm.near_duplicates import near_duplicates
from lotwise.llm.quality import quality
from lotwise.llm.shards import sharded_corpus
from lotwise.session import materialize, read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _as_ids(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("key").alias("doc_id"), "text", "lang")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    docs = docs.select(*COLUMNS).withColumn("key", F.xxhash64("doc_id", "text"))
    rejected = materialize(quality(_as_ids(docs)).where("not kept").select(F.col("doc_id").alias("key")).distinct())
    return docs.join(dimension(rejected), "key", "left_anti").select(*COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    # An id may come with several texts, so documents go by both.
    docs = docs.select(*COLUMNS).withColumn("key", F.xxhash64("doc_id", "text"))
    copies = materialize(near_duplicates(_as_ids(docs)).where("not kept").select(F.col("doc_id").alias("key")).distinct())
    return docs.join(dimension(copies), "key", "left_anti").dropDuplicates(["key"]).select(*COLUMNS)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages they share with the benchmark; a document of nothing else goes."""
    docs = docs.select(*COLUMNS).withColumn("key", F.xxhash64("doc_id", "text"))
    cut = cut_passages(_as_ids(docs), read_table(spark, folder, "benchmark")).where("cut")
    cut = materialize(cut.select(F.col("doc_id").alias("key"), F.col("text").alias("rest")).distinct())
    text = F.coalesce("rest", "text")
    left = docs.join(dimension(cut), "key", "left").where("rest is null or rest != ''")
    return left.withColumns({"text": text, "n_chars": F.length(text).cast("bigint")}).select(*COLUMNS)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    mixed = mix_documents(docs.select(*COLUMNS))
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def sharded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with shards of equal size, equal texts together."""
    return sharded_corpus(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`, each written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
