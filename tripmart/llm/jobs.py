"""The corpus jobs: each applies one operator to its whole input table.

Every job is a function of the session and the folder of input tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import table
from tripmart.llm.decontaminate import find_leaks
from tripmart.llm.id_files import round_trip
from tripmart.llm.language_id import fit_language_models, identify_languages
from tripmart.llm.lexical_search import index_documents, search
from tripmart.llm.neighbours import nearest_neighbours
from tripmart.llm.ngram_model import score_texts
from tripmart.llm.packing import pack_documents
from tripmart.llm.quality import fit_quality, rate_documents
from tripmart.llm.repeats import remove_repeats
from tripmart.llm.resampling import resample
from tripmart.llm.simhash import near_duplicates
from tripmart.llm.tokens import tokenizer_json
from tripmart.llm.url_filter import RULE_SCHEMA, judge_urls

#: Rules of the crawl: action, host (with its subdomains) and path prefix.
CRAWL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every crawled page by the rules for its host and path."""
    rules = spark.createDataFrame(CRAWL_RULES, RULE_SCHEMA)
    return judge_urls(table(spark, source_dir, "pages"), rules)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1024 ids."""
    return pack_documents(table(spark, source_dir, "documents"), tokenizer_json("byte_bpe_50k.json"))


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as compressed token-id files and report each document as read back."""
    back = round_trip(table(spark, source_dir, "documents"), tokenizer_json("word_bpe_49k.json"), end_id=1)
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _remainder(divisor: int) -> Column:
    """Remainder of the CRC32 of a document's id as text, which deals documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document from the labels of two thirds of them."""
    documents = table(spark, source_dir, "documents")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    models = fit_language_models(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", "text", held_out.alias("held_out")), models).drop("text")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near copies."""
    return near_duplicates(table(spark, source_dir, "documents"), shingle=4, most_bits=4)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with how much of it is there."""
    return find_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document by a model of three words at a time, learned from six sevenths of them."""
    held_out = F.coalesce(_remainder(7) == 2, F.lit(False))
    return score_texts(table(spark, source_dir, "documents"), ~held_out).withColumn("held_out", ~F.col("learned"))


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_neighbours(table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate every document from the graded ones: toxic, poor or good."""
    documents, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = documents.select("doc_id", "text").join(labels.select("doc_id", grade.alias("grade")), "doc_id")
    model = fit_quality(rated, n_grades=3)
    return rate_documents(documents.select("doc_id", "text"), model, wanted=2).drop("text")


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove all strings of 200 bytes that occur more than once, and report what each document keeps."""
    cut = remove_repeats(table(spark, source_dir, "documents").select("doc_id", "text"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weigh every document by how much its word sequences look like the benchmark's, and draw 5 % of them."""
    return resample(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), percent=5)


def documents_for_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return search(index_documents(table(spark, source_dir, "documents")), table(spark, source_dir, "benchmark"), k=10)
