"""The training-data operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.bytebpe import encode_documents
from larder.llm.common import read_table, work_folder
from larder.llm.language import fit, identify
from larder.llm.linededup import remove_repeated_lines
from larder.llm.metricjoin import near_vectors
from larder.llm.mixing import mix_sources
from larder.llm.nearest import nearest_vectors
from larder.llm.packing import pack_documents
from larder.llm.personal import KINDS, find_personal_data
from larder.llm.search import search
from larder.llm.shinglejoin import shingle_groups
from larder.llm.tokenfiles import read_files, write_token_files
from larder.llm.warc import archive_pages, read_archives
from larder.llm.whitening import whiten_vectors


def tokenizer_file(name: str) -> str:
    """Text of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and packed into sequences of 4096 tokens; one row per piece."""
    docs = read_table(spark, data_dir, "documents")
    packed = pack_documents(docs, work_folder(spark, "packing"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def byte_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's byte-level BPE ids and the text decoded from them, as digests."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids as read back from token-id files in ``doc_id`` order."""
    docs = read_table(spark, data_dir, "documents")
    files, folder = write_token_files(docs, work_folder(spark, "token-files"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record as read back from compressed web archives."""
    archives, folder = archive_pages(read_table(spark, data_dir, "pages"), work_folder(spark, "archives"))
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), work_folder(spark, "near-vectors"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the patterns find, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    by_pattern = F.filter("found", lambda s: ~s["added"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed("found").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by four fifths or more common word shingles."""
    return shingle_groups(read_table(spark, data_dir, "documents"), work_folder(spark, "shingles"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier lines of the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"), work_folder(spark, "lines"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the terms they share."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return search(docs, items, work_folder(spark, "search"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 32 components of most variance, each scaled to variance 1."""
    rows = whiten_vectors(read_table(spark, data_dir, "embeddings"), work_folder(spark, "whitening"))
    return rows.withColumn("deviation", F.col("deviation").cast("long"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), work_folder(spark, "mix"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")
