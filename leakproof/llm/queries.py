"""Corpus jobs over the tables of a data folder.

Each takes a session and the folder that holds the tables, runs one operator over the whole table
with production settings, and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.llm import alignment, exact_dedup, mixing, near_dedup, neighbours, packing, quality, repeats, toxicity, url_rules
from leakproof.sources.tables import load

# Which sites' pages a crawl may use; the longest fitting rule decides.
CRAWL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def ranks_path() -> str:
    """The vocabulary of the byte-level tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pieces_path() -> str:
    """The model of the piece tokenizer, in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048, with a checksum of every piece."""
    pieces = packing.pack(load(spark, data_dir, "documents"), ranks_path(), length=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, white space aside, and which of them stays."""
    return exact_dedup.exact_duplicates(load(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of 150 % of all words with sources weighted 5, 2, 1."""
    taken = mixing.mix(load(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, most_copies=2)
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages may be used, by the crawl's rules on hosts and paths."""
    return url_rules.judge_urls(load(spark, data_dir, "pages"), CRAWL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages of 20 words, and a digest of what is left."""
    cut = repeats.remove_repeats(load(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are 85 % alike in their runs of five words, and which one stays."""
    return near_dedup.near_duplicates(load(spark, data_dir, "documents"), similarity=85)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be labelled toxic."""
    return toxicity.toxicity_scores(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be labelled as good text."""
    return quality.quality_scores(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector among all others."""
    return neighbours.nearest(load(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document, and in how many others they do so too."""
    return alignment.align(load(spark, data_dir, "documents"), ranks_path(), pieces_path())
