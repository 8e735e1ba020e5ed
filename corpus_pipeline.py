"""Prepare a corpus for training: drop toxic texts and near copies, hide personal data, mix, pack.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes it as Parquet and
reads it back as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import mixing, packing, similar_texts, surrogates, toxicity
from cardsentry.llm.common import ROW_KEY, read_table, staged, with_row_key


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the folder's labels, does not reject."""
    model = toxicity.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.with_score(docs, model, "__toxicity").filter(F.col("__toxicity") < toxicity.THRESHOLD).select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest doc_id, null last.

    Texts without words are near copies of nothing; of those, each doc_id stays once.
    """
    rows = with_row_key(docs)
    groups = similar_texts.similar_groups(rows.select(F.col(ROW_KEY).alias("doc_id"), "text")).withColumnRenamed("doc_id", ROW_KEY)
    wordless = F.col("n_shingles") == 0
    kept = (
        groups.join(rows.select(ROW_KEY, "doc_id"), ROW_KEY)
        .groupBy(F.when(wordless, F.col("doc_id")).alias("same_id"), F.when(~wordless | F.col("doc_id").isNull(), F.col("component_id")).alias("group"))
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)).alias("first"))
        .select(f"first.{ROW_KEY}")
    )
    return rows.join(staged(kept, "kept-rows"), ROW_KEY, "left_semi").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data; n_chars follows the new text."""
    hidden = surrogates.replace_entities(docs, key="corpus")
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_similar),
    ("PII", hide_personal_data),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
