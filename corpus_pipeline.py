"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder of input tables. ``run`` writes every stage's result to the
shared folder and starts the next stage from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import stored, table
from tripmart.llm.decontaminate import drop_leaks
from tripmart.llm.language_id import fit_language_models, in_known_languages
from tripmart.llm.packing import pack_documents
from tripmart.llm.repeats import remove_repeats
from tripmart.llm.simhash import without_near_copies
from tripmart.llm.tokens import tokenizer_json


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that fit no language of the labelled ones (if there are any)."""
    return in_known_languages(docs, fit_language_models(docs))


def with_rest(docs: DataFrame, *own: str) -> DataFrame:
    """The ``own`` columns of ``docs``, and all others in one, where no column that an operator adds can clash with them."""
    return docs.select(*own, F.struct(F.lit(None).cast("int").alias("nothing"), *[c for c in docs.columns if c not in own]).alias("rest"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id if they have any."""
    own = ("doc_id", "text")
    left = without_near_copies(with_rest(docs, *own), shingle=4, most_bits=4)
    return left.select([F.col(c) if c in own else F.col("rest")[c].alias(c) for c in docs.columns])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take strings of 200 bytes that occur more than once out of all texts.

    A character of which a cut would leave a part goes too. Documents of nothing but
    repeats stay with an empty text, and ``n_chars`` follows the text.
    """
    cut = remove_repeats(with_rest(docs, "text"), length=200, whole_characters=True)
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept").cast("string")).otherwise(F.col("text"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length(text).cast("long")).otherwise(F.col("rest")["n_chars"])
    return cut.select([new.get(c, F.col("rest")[c]).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences of at most 1024 ids."""
    return pack_documents(docs, tokenizer_json("byte_bpe_50k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
