"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Documents in no known
language go first; then lines that repeat earlier ones, near copies of whole
documents, and personal data. What stays is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import read_table, stored, work_folder
from larder.llm.language import fit, keep_identified
from larder.llm.linededup import remove_repeated_lines
from larder.llm.packing import pack_documents
from larder.llm.personal import mask_personal_data
from larder.llm.queries import tokenizer_file
from larder.llm.shinglejoin import shingle_groups


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, set to the length of the text as it now is."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language the model, trained on the labelled ones, accepts."""
    return keep_identified(docs, fit(docs))


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that match earlier ones; one with only white space left goes."""
    changed = remove_repeated_lines(docs, work_folder(spark, "lines"))
    return _recounted(changed.where(F.col("text").rlike(r"(?U)\S")))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = shingle_groups(docs, work_folder(spark, "shingles"))
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def masked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with each span of personal data replaced by its kind."""
    return _recounted(mask_personal_data(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents, packed into sequences of 4096."""
    return pack_documents(docs, work_folder(spark, "packing"), tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", known_language),
    ("lines", fresh_lines),
    ("near-copies", distinct_documents),
    ("personal-data", masked_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next reads it."""
    docs, work = read_table(spark, data_dir, "documents"), work_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"{work}/{name}")
    return docs
