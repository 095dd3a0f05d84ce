"""Prepare a training corpus from the documents table: filter, deduplicate, protect, mix and tokenise.

``STAGES`` lists the steps in order.  Each takes (spark, docs, base), where
``base`` is the folder of tables, and returns a DataFrame; ``run`` writes every
step's result to the session's shared folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.llm import bpe_codec, jaccard_join, source_mix, surrogates, toxicity
from barhouse.session import materialize
from barhouse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose nearest labelled examples are mostly not toxic."""
    model = toxicity.fit(docs, read_table(spark, base, "labels"))
    return toxicity.score_documents(docs, model).where("score < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group linked by 80% of common five-word shingles."""
    return jaccard_join.one_of_each_group(docs, words=5, percent=80)


def protect_people(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The same documents with surrogates for personal data and secrets."""
    replaced = surrogates.pseudonymise(docs, surrogates.session_key(spark)).select("row.*", "text")
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every document, with repeats by source weight, in the order of the mix."""
    return source_mix.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document of the mix."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe_codec.encode_documents(docs, ranks, keep=("ids",))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", protect_people),
    ("source mix", mix_by_source),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of the table folder ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
