"""Corpus jobs over a folder of tables: each reads its whole table and returns its full result."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm import decontamination, language_id, licences, packing, sharding, vector_search
from harmonia.llm.fuzzy_lines import line_report
from harmonia.llm.likelihood import score_documents
from harmonia.llm.main_text import extract_main_text
from harmonia.llm.near_duplicates import near_duplicate_components
from harmonia.llm.repeated_bytes import without_repeated_bytes


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat passages of which benchmark items."""
    return decontamination.leak_digests(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors closest to every twentieth one, exactly."""
    return vector_search.top_k(_read(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences, with a checksum of its tokens.

    ``ids_crc32`` is taken of the ids as little-endian 32-bit numbers.
    """
    pieces = packing.pack_documents(_read(spark, tables, "documents"), packing.default_tokenizer())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(ids.values.to_numpy().astype("<i4").tobytes()) for ids in batch.column("ids")]
            at = batch.schema.get_field_index("ids")
            yield batch.set_column(at, "ids_crc32", pa.array(sums, pa.int64()))

    kinds = [("ids_crc32", "long") if f.name == "ids" else (f.name, f.dataType.simpleString()) for f in pieces.schema]
    return pieces.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in kinds))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, with the fold that the model never saw marked."""
    return language_id.held_out_languages(_read(spark, tables, "documents"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The training shard of every document, out of 64."""
    shards = [f"shard-{k:03d}" for k in range(64)]
    return sharding.assign_shards(_read(spark, tables, "documents").select("doc_id", "source", "n_chars"), "doc_id", shards)


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices and grants found in every document."""
    return licences.document_licences(_read(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The component of near duplicates that each document belongs to."""
    return near_duplicate_components(_read(spark, tables, "documents"))


def fuzzy_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Which lines of each document repeat earlier ones, exactly or nearly."""
    return line_report(_read(spark, tables, "documents"))


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats earlier text, and a checksum of what is left."""
    return without_repeated_bytes(_read(spark, tables, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """The log-probability of every document, learned from six sevenths of them."""
    documents = _read(spark, tables, "documents").select("doc_id", "text")
    held_out = language_id.fold("doc_id", 7) == 2
    return score_documents(documents, documents.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    pages = _read(spark, tables, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
