"""The corpus jobs: each applies one operator to a whole table of ``base_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import alignment, bpe, fingerprints, html, language, licenses, packing, pii, simhash, substrings, topk, vectors
from tidepool.llm.common import corpus_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return vectors.nearest(corpus_table(spark, base_dir, "embeddings"), "vec_id % 20 = 0", 20)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    return pack_documents(corpus_table(spark, base_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    encoded = bpe.encode_documents(docs, bpe.default_tokenizer())
    return packing.pack(packing.cut_pieces(encoded, SEQUENCE_TOKENS, END_OF_DOCUMENT), SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return predict_languages(corpus_table(spark, base_dir, "documents")).select("doc_id", "held_out", "lang_pred", "score")


def predict_languages(docs: DataFrame) -> DataFrame:
    docs = docs.withColumn("held_out", F.expr("coalesce(crc32(CAST(CAST(doc_id AS string) AS binary)) % 4 = 2, false)"))
    return language.identify(docs, *language.fit(docs.where("NOT held_out")))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = bpe.encode_documents(corpus_table(spark, base_dir, "documents"), bpe.default_tokenizer(), decode=True)
    return encoded.select(
        "doc_id", F.expr("CAST(length(ids) DIV 4 AS bigint)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = corpus_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return html.main_text(pages).select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that near-equal ones form."""
    return simhash.near_duplicates(corpus_table(spark, base_dir, "documents"), shingle=3, max_bits=3)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy's and with the next document's."""
    found = fingerprints.compare_with_next(corpus_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def license_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The license statements in all documents."""
    return licenses.scan(corpus_table(spark, base_dir, "documents"), licenses.statements(spark))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all documents: counts of standard forms, and every span found."""
    found = pii.find(corpus_table(spark, base_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.expr(f"CAST(size(filter(base, x -> x.kind = '{kind}')) AS bigint)").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in pii.KINDS], F.sha2(pii.joined_spans("base").cast("binary"), 256).alias("base_sha256"),
        pii.joined_spans("entities").alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one holds."""
    found = substrings.remove_repeats(corpus_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def highest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every fiftieth vector, exactly."""
    return topk.top_scores(corpus_table(spark, base_dir, "embeddings"), "vec_id % 50 = 0", 5, steps=256)


HIGHEST_SCORES_SQL = """
WITH v AS (
  SELECT vec_id, min(list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE)))) AS v
  FROM embeddings
  WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
  GROUP BY vec_id
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, CAST(list_dot_product(q.v, c.v) AS BIGINT) AS score
  FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank FROM scored
)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 5
"""


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are."""
    found = alignment.align(corpus_table(spark, base_dir, "documents"), *alignment.default_tokenizers())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256")
    counts = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    return alignment.weigh_links(found.select(*counts, digest, "links", "times")).select(*counts, "n_best", "count_sum", "groups_sha256")
