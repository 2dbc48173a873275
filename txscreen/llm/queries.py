"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txscreen.llm import (
    cap_filters, hilbert_search, language_profiles, mixture_shards, packing, piece_model, secret_scan, set_links, token_files, toxicity,
    whitening,
)
from txscreen.llm.bytepairs import REMEMBERED_WORDS, tokenizer_file
from txscreen.session import new_run_dir, stage

VOCABULARY, RANKS = "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"
SHARDS = 24
SEQUENCE = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and read them back: position, count and checksum of each one's ids."""
    files = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), files, tokenizer_file(tokenizers, VOCABULARY))
    found = token_files.read_token_files(spark, files)
    count = (F.octet_length("ids") / 4).cast("long")
    return found.select(F.col("key").alias("doc_id"), "start", count.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with sources in equal proportion in each shard."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + F.lit(8).cast("long")).alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = mixture_shards.assign_shards(docs, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def round_trip_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary: digests of its ids and of the decoded bytes."""
    ranks = tokenizer_file(tokenizers, RANKS)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    decoded = piece_model.decode_texts(piece_model.encode_texts(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizers: str | None = None, remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Every piece of the documents with its place in sequences of 1024 ids."""
    pieces = packing.cut_texts(docs, tokenizer_file(tokenizers, VOCABULARY), SEQUENCE, remembered=remembered)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = packing.pack(stage(pieces, "pieces"), SEQUENCE)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 ids."""
    return pack_documents(spark, _table(spark, folder, "documents"), tokenizers)


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among the embeddings of each label: links, group and whether the row stays."""
    return cap_filters.link_vectors(_embeddings(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _embeddings(spark, folder)
    return hilbert_search.nearest(vectors, vectors.filter("vec_id % 50 = 0"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def with_language(docs: DataFrame) -> DataFrame:
    """Add ``found`` (lang and score), learnt from the four fifths of the documents that are not held out."""
    prototypes = language_profiles.learn_prototypes(docs.filter(~_held_out()))
    return docs.withColumn("found", language_profiles.language_of(F.col("text"), prototypes))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    found = with_language(_table(spark, folder, "documents"))
    return found.select("doc_id", _held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret in the documents: where it begins, its length and digest, and how sure the forest is."""
    model = secret_scan.train(secret_scan.training_findings(spark))
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", F.explode(secret_scan.find_secrets(F.col("text"), F.col("source"), model)).alias("secret"))
    return found.select(
        "doc_id",
        F.col("secret.start").alias("start"),
        F.length("secret.candidate").alias("length"),
        F.sha2("secret.candidate", 256).alias("secret_sha256"),
        F.col("secret.score").alias("score"),
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return set_links.link_texts(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learnt from the labelled three quarters that are not held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.learn_toxicity(docs, _table(spark, folder, "labels").filter(~held_out))
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), model)
    score = F.col("toxicity")
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight main components of all, each with variance one; entries count in steps of 1/1024."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    whole = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + F.lit(100_000).cast("long"))
    usable = vectors.filter(whole & (F.size("embedding") > 0)).select("vec_id", steps.alias("steps"))
    learnt = whitening.learn_whitening(usable.select("steps"))
    if learnt is None:
        columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], columns)
    found = whitening.whiten(usable, learnt)
    return found.select(
        "vec_id", "component", F.lit(learnt.n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(learnt.identity_error).alias("identity_error"),
    )
