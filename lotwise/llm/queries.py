"""The operators applied to the tables of a data folder, each as a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.decontamination import find_passages
from lotwise.llm.language_model import score_texts
from lotwise.llm.mixing import taken_words
from lotwise.llm.near_duplicates import near_duplicates
from lotwise.llm.page_text import extract_pages
from lotwise.llm.personal_data import KINDS, find_personal_data, spans_as_text
from lotwise.llm.quality import quality
from lotwise.llm.resampling import resample
from lotwise.llm.shards import shard_documents
from lotwise.llm.site_lines import site_lines_of_pages
from lotwise.llm.toxicity import score_toxicity
from lotwise.llm.url_filter import judge_urls, page_links
from lotwise.llm.vector_codes import compress_vectors, with_label_error
from lotwise.session import read_table

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, folder, "pages"))


def pages_without_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's visible text without the lines that its site repeats."""
    return site_lines_of_pages(read_table(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of each page may be used."""
    pages = read_table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    judged = judge_urls(pages.select("page_id", "url"), rules, page_links(pages))
    return judged.select("page_id", "url", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict matches, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(spans_as_text(base), 256).alias("base_sha256"),
        spans_as_text(F.col("spans")).alias("spans"), F.size("spans").cast("bigint").alias("n_spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards whose row counts are at most one apart, equal texts together."""
    placed = shard_documents(read_table(spark, folder, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of each document."""
    return taken_words(read_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score under the language models of the corpus."""
    return score_texts(read_table(spark, folder, "documents"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document is in, by four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4, percent=80)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return quality(read_table(spark, folder, "documents"), min_words=50, max_repeat_percent=50)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), width=10)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every usable vector, its error and that of its label, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, folder, "embeddings"), scale=4096, parts=8, entries=16, rounds=6)
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
    return with_label_error(coded).select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the quarter of them drawn by it."""
    drawn = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), buckets=10_000, percent=25, min_words=20, seed=7)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
