"""The text operators applied to the stored tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import bpe, embedding_caps, license_scan, lines, mixing, multi_index, quality, secret_scan, simhash, vector_codes
from shelfline.operators.joins import broadcast_if_small
from shelfline.operators.layout import saved
from shelfline.operators.sizing import BROADCAST_ROW_LIMIT
from shelfline.sources.tables import read_table

FOLDS = 5


def unique_text_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat, exactly or nearly, an earlier line of the
    corpus: doc_id, removed_lines, text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return lines.unique_lines(docs, "removed_lines").select("doc_id", "removed_lines", "text")


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the fold kept from training."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document from a model that never saw the labels of the held-out
    fold: doc_id, held_out, score, predicted."""
    texts = quality.measured(read_table(spark, sf_dir, "documents"))
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    scores = quality.scored(texts, quality.train(texts, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def text_token_digests(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests: doc_id, n_tokens,
    ids_sha256, decoded_sha256.  ``vocabulary`` defaults to the word-level file in the folder
    named by TOKENIZER_DIR."""
    codec = bpe.Codec(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coded = codec.encoded(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return codec.decoded(coded).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: doc_id, fingerprint (16
    hex digits), component_id."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix of sources takes of every document: doc_id, size, source_size, target
    (both of its source), taken."""
    taken = mixing.taken_words(read_table(spark, sf_dir, "documents"), weights=[5, 2, 1], share=1.5, most=2.0)
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def text_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists kind:start:end of all findings; ``base_sha256`` is the digest of the same
    list without the literals found by reading assignments.
    """
    found = read_table(spark, sf_dir, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("found"))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(named(F.filter("found", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        named(F.col("found")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector: vec_id, n_links, component_id, kept."""
    return embedding_caps.near_duplicates(read_table(spark, sf_dir, "embeddings"), similarity=0.98)


def text_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents: doc_id, passage, license, similarity."""
    return license_scan.license_notices(read_table(spark, sf_dir, "documents"), least=0.8)


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All vectors as 16 one-byte codes: vec_id, code (hexadecimal), error, label_error (sum of
    the errors of its label), codebooks_sha256 (digest of what the codes refer to)."""
    coded, books = vector_codes.compressed(read_table(spark, sf_dir, "embeddings"), parts=16, entries=64, rounds=2, scale=256)
    coded = saved(coded, "codes")
    totals = saved(coded.groupBy(F.col("label").alias("same")).agg(F.try_sum("error").alias("label_error")), "label-errors")
    coded = coded.join(broadcast_if_small(totals, BROADCAST_ROW_LIMIT), F.col("label").eqNullSafe(F.col("same")))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product with every twentieth vector: query_id, rank,
    vec_id, score."""
    return multi_index.neighbours(read_table(spark, sf_dir, "embeddings"), "vec_id % 20 = 0", count=20)
