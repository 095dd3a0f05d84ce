"""Corpus jobs over a folder of tables: each function takes (spark, base) and returns one table's result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.llm import (
    bpe_codec,
    html_text,
    jaccard_join,
    ranked_search,
    source_mix,
    substring_dedup,
    surrogates,
    token_counts,
    token_store,
    toxicity,
    vector_dedup,
    vector_search,
)
from barhouse.sources.tables import read_table


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents without passages of 35 or more words that also stand elsewhere."""
    documents = read_table(spark, base, "documents")
    return substring_dedup.remove_repeats(documents, window=35, keep_text=False).drop("kept_text")


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents linked by 90% of common three-word shingles."""
    documents = read_table(spark, base, "documents")
    return jaccard_join.similar_groups(documents, words=3, percent=90).drop("group")


def main_text_of_pages(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_pages(read_table(spark, base, "pages"))


def byte_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded with the multilingual rank file."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe_codec.encode_documents(read_table(spark, base, "documents"), ranks, keep=())


def weighted_source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words taken from every document when sources are mixed 5 : 2 : 1 to one and a half times the corpus."""
    return source_mix.mix_sources(read_table(spark, base, "documents")).drop("copies", "row_hash")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    embeddings = read_table(spark, base, "embeddings")
    return vector_search.nearest_neighbours(embeddings, F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return vector_dedup.near_duplicates(read_table(spark, base, "embeddings"), threshold=0.9)


def stored_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Where every document's token ids lie in the token store, with their number and checksum."""
    path = token_store.token_path(spark, f"tokens-{uuid.uuid4().hex}")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_tokens(read_table(spark, base, "documents"), path, tokenizer, end_id=2)
    return token_store.read_tokens(spark, path, keep_ids=False).drop("ids")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the ids is held out from learning."""
    documents, labels = (read_table(spark, base, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit(documents, labels, may_learn=~held_out)
    scored = toxicity.score_documents(documents.select("doc_id", "text"), model)
    return scored.select("row.doc_id", "score", "evidence").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def pseudonymised_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents with surrogates for personal data and secrets."""
    replaced = surrogates.pseudonymise(read_table(spark, base, "documents"), surrogates.session_key(spark))
    return replaced.select("row.doc_id", "text", F.size("entities").cast("long").alias("n_entities"), "entities")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of all documents, and which exceed a context of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read_table(spark, base, "documents"), tokenizer, limit=1024)


def documents_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find training text that gives answers away."""
    documents, benchmark = (read_table(spark, base, name) for name in ("documents", "benchmark"))
    return ranked_search.best_documents(documents, benchmark, best=10)
