"""From raw documents to training tokens in five stages.

Each stage takes a Spark session, the documents that the stage before it kept,
and the folder of tables, and returns a DataFrame. All stages but the last
return the columns of ``documents``. ``run`` writes every stage's result as
Parquet under the shared work folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm.bpe import default_ranks, encode_texts
from cartload.llm.decontaminate import WINDOW, find_contamination
from cartload.llm.language import UNKNOWN, identify, train
from cartload.llm.near_duplicates import keep_one_of_each
from cartload.llm.rows import put_back, set_aside, without_rows
from cartload.llm.secrets import scan_secrets
from cartload.session import save_table

MIN_LANGUAGE_SCORE = 0.5  # below this, a text is as likely in some other language
SECRET_MARK = "[secret]"
MIN_ITEM_WORDS = WINDOW  # shorter benchmark items, such as "Yes", occur in clean documents too
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text is in a language that the labelled documents teach."""
    found = identify(set_aside(docs, "text"), train(docs))
    return put_back(found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)), docs, "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share ten or more words in a row with a benchmark item.

    Items of fewer than ``MIN_ITEM_WORDS`` words are left out.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_contamination(docs, items.where(F.regexp_count("text", F.lit(WORD)) >= MIN_ITEM_WORDS))
    return without_rows(docs, found.where("n_hit > 0"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with a mark in place of each secret."""
    used = ("text", "n_chars")
    found = scan_secrets(set_aside(docs, *used), default_ranks(), mark=SECRET_MARK)
    length = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return put_back(found.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)), docs, *used)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    docs = docs.select("doc_id", "lang", "source", "text")
    return encode_texts(docs, default_ranks(), intact="intact").select(
        "doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", "intact"
    )


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), name)
    return docs
