"""Each text operator over a whole table of the data folder, with digests of what it gives."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.llm import (bpe, decontaminate, lm_scoring, pii, repetition, sharding, simhash, token_counts, token_store,
                           warc, whitening)
from learnlake.session import new_run_dir

SHARDS = 40
CONTEXT_TOKENS = 2048


def tokenizer_spec(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return bpe.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 40 shards with row counts at most one apart, as read back from them."""
    written = sharding.write_shards(table(spark, data_dir, "documents"), new_run_dir(spark, "shards"), SHARDS)
    slot, shard = written.columns[-2:]
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"),
        F.col(shard).alias("shard"), F.col(slot).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable every document is to a model of the whole corpus."""
    return lm_scoring.score_documents(table(spark, data_dir, "documents"))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    spec = tokenizer_spec("word_bpe_49k.json")
    decoded = bpe.encode_documents(table(spark, data_dir, "documents"), spec, with_text=True)
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from web archives: payload, and whether it is stored or refers to an equal one."""
    paths = warc.write_archives(table(spark, data_dir, "pages"), new_run_dir(spark, "warc"))
    records = warc.read_archives(spark, paths)
    page = F.regexp_extract("id", "<urn:page:(-?[0-9]*):", 1)
    stored = F.regexp_extract("refers_to", "<urn:page:(-?[0-9]+)>", 1)
    is_response = F.col("type") == "response"
    length = F.regexp_extract(F.decode("block", "UTF-8"), "(?i)content-length: *([0-9]+)", 1)
    return records.select(
        F.when(page != "", page).cast("long").alias("page_id"),
        F.when(is_response, F.octet_length("payload").cast("long")).otherwise(
            F.when(length != "", length).cast("long")).alias("payload_bytes"),
        F.when(is_response, F.sha1("payload")).otherwise(F.substring_index("digest", ":", -1)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(~is_response, stored).cast("long").alias("refers_to"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids as read back from binary files: where they start, how many, and a checksum."""
    files = token_store.write_token_files(table(spark, data_dir, "documents"), new_run_dir(spark, "tokens"),
                                          tokenizer_spec("byte_bpe_50k.json"))
    return token_store.read_token_files(spark, files).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return decontaminate.find_benchmark_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern finds, and all spans."""
    found = pii.find_pii(table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(F.encode(span_text(base), "UTF-8"), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of every document and whether the quality rules keep it."""
    return repetition.score_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "longest_repeat")


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is too long for the context of a model."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_spec("word_bpe_49k.json"), limit=CONTEXT_TOKENS).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", "over_limit")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of every embedding after whitening, a row each, with the figures of the whole fit."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.Whitening.fit(vectors)
    error = model.identity_error(vectors)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    found = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened", explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"))
