"""From raw documents to packed training sequences.

Every stage works on what its predecessor kept.  Its result is written as
Parquet and read again, so that a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.line_dedup import remove_repeated_lines
from roadlake.llm.ngram_join import similar_documents
from roadlake.llm.packing import pack_documents
from roadlake.llm.personal_data import find_personal_data, mask_personal_data
from roadlake.llm.quality_rules import good_documents
from roadlake.llm.tokenizer_files import tokenizer_path
from roadlake.sources.tables import read_table, stored


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars counted anew, after a stage that changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut multi-line passages that an earlier document has too."""
    counted = "n_removed_lines"
    while counted in docs.columns:
        counted += "_"
    return _with_length(remove_repeated_lines(docs, counted).drop(counted))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of every group of near copies."""
    others = similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data."""
    return _with_length(mask_personal_data(find_personal_data(docs)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [("quality rules", quality), ("line dedup", lines), ("near copies", near_copies),
          ("personal data", personal_data), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
