"""Ready-made jobs over a folder of ``documents``, ``pages`` and ``embeddings`` tables.

Each job takes a SparkSession and the folder and returns a DataFrame. Tokenizer
files are read from ``tokenizer_dir``, by default the folder that the environment
variable ``TOKENIZER_DIR`` names; executors get their contents from the driver.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import jaccard_join, language, likelihood, mixing, passages, quality, sampling, sharding, token_files, url_rules, vectors
from tidemark.runtime import new_run_dir

#: Rules of the crawl: hosts with all their subdomains, and starts of paths.
CRAWL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: The ID that ends each document in token files.
END_ID = 1
#: Shards that the corpus is split into.
SHARDS = 16


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(column: str) -> Column:
    """One of five fixed parts of the documents."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    return (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl's rules allow or block each page's URL, and the rule that decides."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.rule_table(spark, CRAWL_RULES)).drop("url")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat text of an earlier document or place."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    docs = _table(spark, tables_dir, "documents")
    judged = quality.judge(docs.select("doc_id", "text"), quality.fit_languages(docs))
    return judged.select("doc_id", "quality.*")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return vectors.similar_vectors(_table(spark, tables_dir, "embeddings"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each document under models of four fifths of the documents."""
    docs = _table(spark, tables_dir, "documents")
    return likelihood.text_likelihoods(docs, tokenizer_file("piece_bpe_32k.model"), _fold("doc_id") != 1)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "mix.*")


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of each document, and whether it decodes to the document's text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", F.col("text").alias("own"))
    decoded = sampling.decode_segmentations(sampling.sample_segmentations(docs, model), model)
    lossless = F.col("decoded") == F.coalesce("own", F.lit(""))
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", lossless.alias("lossless"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs have a Jaccard similarity of 0.9 or more."""
    return jaccard_join.similar_documents(_table(spark, tables_dir, "documents"), n=3, percent=90)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by models of the other documents' letters; a fifth is held out."""
    docs = _table(spark, tables_dir, "documents")
    models = language.train(docs, _fold("doc_id") != 0)
    found = language.identify(docs.select("doc_id", "text"), models)
    return found.select("doc_id", (_fold("doc_id") == 0).alias("held_out"), "lang_pred", "score", "unusual")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files; returns where each lies in them, read back from the files."""
    path = f"{new_run_dir(spark, 'token-files')}/tokens"
    docs = _table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json").decode(), END_ID)
    return token_files.token_file_documents(spark, path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document: equal texts together, shards of nearly equal size in bytes."""
    found = sharding.assign_shards(_table(spark, tables_dir, "documents"), SHARDS)
    return found.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))
