"""Corpus jobs over a folder of tables: documents, benchmark, labels and pages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    alignment,
    boundary_bpe,
    byte_bpe,
    decontaminate,
    exact_dedup,
    jaccard_join,
    language_id,
    lm_score,
    secret_scan,
    toxicity,
    warc,
    whitening,
)
from tillroll.llm.sampling import not_in_fold
from tillroll.llm.store import new_folder

#: A document is rejected as toxic from this score on.
TOXIC = 0.7
#: Files in the folder TOKENIZER_DIR: ranks, the same vocabulary with merges, and a sentencepiece model.
RANKS = "byte_bpe_50k.tiktoken"
VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies: documents linked by 80 % common five-word shingles, directly or through others."""
    return jaccard_join.jaccard_components(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    encoded = byte_bpe.encode_texts(_table(spark, folder, "documents"), _tokenizer(RANKS), digests=True)
    return encoded.select(
        F.col("id").alias("doc_id"), "n_tokens", F.col("ids").alias("ids_sha256"), F.col("decoded").alias("decoded_sha256")
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and places of known patterns, and of random-looking strings."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["place"] < 3)
    count = lambda place: F.size(F.filter("spans", lambda s: s["place"] == place)).cast("long")
    return found.select(
        F.col("id").alias("doc_id"),
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secret_scan.listed(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.listed(F.col("spans")).alias("spans"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the row that stays of all rows with its text, ignoring the case of A-Z."""
    documents = _table(spark, folder, "documents")
    state = exact_dedup.fold_into_state(spark, f"{folder}/documents.parquet", documents.schema, new_folder(spark, "dedup"))
    return exact_dedup.copies(documents, state).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    documents = _table(spark, folder, "documents")
    taught = not_in_fold("doc_id", 4, 2)
    model = language_id.learn_languages(documents.where(taught))
    found = language_id.identify_languages(documents, model)
    return found.select(
        F.col("id").alias("doc_id"), (~not_in_fold("id", 4, 2)).alias("held_out"), F.col("lang").alias("lang_pred"), "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    documents = _table(spark, folder, "documents")
    model = toxicity.learn_toxicity(documents, _table(spark, folder, "labels").where(not_in_fold("doc_id", 3, 1)))
    return toxicity.score_toxicity(documents, model).select(
        F.col("id").alias("doc_id"),
        (~not_in_fold("id", 3, 1)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by word counts and by the mixing model; a seventh is held out."""
    documents = _table(spark, folder, "documents")
    scored = lm_score.score_texts(documents, not_in_fold("doc_id", 7, 2))
    return scored.select(
        F.col("id").alias("doc_id"),
        (~not_in_fold("id", 7, 2)).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside ten-word windows of benchmark items, and the items they are from."""
    hits = decontaminate.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return hits.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(listed.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back and list the records."""
    path = new_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_payloads(warc.read_chunks(spark, path)).select(
        F.col("record").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"),
        "refers_to",
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the leading 32 whitened components, with how well the whitening holds."""
    vectors = _table(spark, folder, "embeddings")
    model = whitening.fit_whitening(vectors)
    error = whitening.identity_error(vectors, model)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        F.col("id").alias("vec_id"),
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whole_text_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, special tokens among them, with digests of its ids and of the decoded text."""
    encoded = boundary_bpe.encode_whole_texts(_table(spark, folder, "documents"), _tokenizer(VOCABULARY))
    return encoded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their pairs are in all documents."""
    found = alignment.alignment_counts(_table(spark, folder, "documents"), _tokenizer(VOCABULARY), _tokenizer(PIECES))
    return found.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
