"""From raw documents to token files: the corpus pipeline.

Toxic documents go, one document of each group of near copies stays,
documents that hold benchmark items go, the rest is repeated until kinds of
text have their wanted shares, and the result is written as token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import decontaminate, mixing, simhash, toxicity
from matchflow.llm.batches import read_table
from matchflow.llm.queries import kind_of_text, tokenizer_file
from matchflow.llm.token_files import read_token_files, write_token_files
from matchflow.session import run_dir

#: Token shares after mixing; every document is read at least once.
TARGETS = {"clean": 0.88, "junk": 0.12}


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on all labels, scores under one half."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_kinds(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of kinds that fall short of ``TARGETS`` more often."""
    labels = read_table(spark, sf_dir, "labels").withColumn("domain", kind_of_text())
    named = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    at = {name: f"c{i}" for i, name in reversed([*enumerate(docs.columns)])}
    labels = labels.select(F.col("doc_id").alias(at["doc_id"]), "domain")
    mixed = mixing.mix_sources(named, labels, TARGETS, at["doc_id"], at["text"], least=1.0, keep_text=True)
    return mixing.repeat_rows(mixed, "copies").select(*named.columns).toDF(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, as an index read back from them."""
    folder = run_dir(spark, "corpus-tokens")
    write_token_files(docs, folder, tokenizer_file())
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("remove_toxic", remove_toxic),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_benchmark_items", remove_benchmark_items),
    ("mix_kinds", mix_kinds),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
