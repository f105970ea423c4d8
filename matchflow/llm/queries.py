"""The text operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row per document
(or conversation view, or benchmark hit) over the whole table.  ``data_dir``
holds ``documents``, ``labels``, ``benchmark`` and ``conversations`` as
Parquet.  Tokenizer files are read from the folder that the environment
variable ``TOKENIZER_DIR`` names, on every worker.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import (decontaminate, language, line_dedup, mixing, multi_index, simhash,
                           toxicity)
from matchflow.llm.batches import read_table, remainder
from matchflow.llm.language_model import fit_language_model, score_texts
from matchflow.llm.token_files import read_token_files, write_token_files
from matchflow.session import run_dir

#: Wanted shares of tokens by kind of text.
TARGETS = {"clean": 0.9, "junk": 0.08, "toxic": 0.02}


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def kind_of_text() -> Column:
    """The mixing domain that a row of ``labels`` stands for."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(
        F.col("quality") == 1, "clean")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near copies."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a network trained on four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    known = remainder("doc_id", 5) != 0
    model = toxicity.fit_toxicity(docs.filter(known), read_table(spark, data_dir, "labels").filter(known))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (~known).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list them as read back from there."""
    folder = run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file())
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or slightly edited."""
    return decontaminate.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many an earlier one has already, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to read each document so that token shares by kind of text meet ``TARGETS``."""
    labels = read_table(spark, data_dir, "labels").withColumn("domain", kind_of_text())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mixing.mix_sources(docs, labels, TARGETS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document by word frequency and by the attention model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn(
        "held_out", remainder("doc_id", 10) == 0)
    model, counts = fit_language_model(docs.filter("not held_out"), tokenizer_file())
    return score_texts(docs, model, counts).withColumn("train_tokens", F.lit(model.train_tokens).cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document by a network trained on two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 3) == 1
    model = language.fit_language(docs.filter(~held_out))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each embedding to those of cosine 0.95 or more, and the smallest id of its group."""
    return multi_index.link_vectors(read_table(spark, data_dir, "embeddings"))
