"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, base_dir) and works on everything that its predecessor kept.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import pii, queries, simhash, substrings
from tidepool.llm.common import corpus_table, stored


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but the id, text and language under names that no operator uses."""
    return docs.toDF(*[c if c in ("doc_id", "text", "lang") else f"_column_{i}" for i, c in enumerate(docs.columns)])


def restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` in ``found``, under their own names again."""
    return found.select(*[F.col(held).alias(own) for held, own in zip(set_aside(docs).columns, docs.columns)])


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that have no language: null text, or text without a letter. Those without
    a ``lang`` get the predicted one.

    Without labelled documents no language can be learned; texts with letters stay all the same.
    """
    found = queries.predict_languages(set_aside(docs)).where(r"lang_pred <> 'und' OR text RLIKE r'\p{L}'")
    return restored(found.withColumn("lang", F.expr("coalesce(lang, nullif(lang_pred, 'und'))")), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates; of repeated rows, one.

    Rows without an id cannot be named as a group's first, so they stay.
    """
    firsts = simhash.near_duplicates(docs.select("doc_id", "text"), shingle=3, max_bits=3).select(F.col("component_id").alias("doc_id")).distinct()
    # Repeated rows share an id, by which the join has dealt them out already.
    kept = docs.join(firsts, "doc_id", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns]).distinct()
    return kept.unionByName(docs.where("doc_id IS NULL").distinct())


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts passages of 50 bytes or more that an earlier document holds; drops texts that vanish."""
    found = substrings.remove_repeats(set_aside(docs)).where("n_removed = 0 OR length(kept) > 0")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.expr("try_validate_utf8(CAST(kept AS string))"))
    whole = F.coalesce(text, F.expr("make_valid_utf8(CAST(kept AS string))"))
    return with_text(found, docs, whole)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Puts the kind of entity in the place of each e-mail, IP address, card and phone number."""
    return with_text(pii.find(set_aside(docs)), docs, pii.masked("text", "entities"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Places every remaining document in a training sequence."""
    return queries.pack_documents(docs)


def with_text(found: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    changed = restored(found.withColumn("text", text), docs)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
