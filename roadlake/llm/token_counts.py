"""Token counts of documents through a cache keyed by content and tokenizer.

Counting tokens is the slow part of many corpus reports, and corpora change
little between runs.  The cache is a Parquet table (content_digest,
tokenizer_digest, n_tokens).  Only texts it lacks are encoded, each distinct
text once, and their counts are appended.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.repeats import split_by_id
from roadlake.llm.tokenizer_files import open_encoder, read_file
from roadlake.sources.tables import stored

CACHE = "content_digest binary, tokenizer_digest string, n_tokens long"


def read_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The cache table at ``folder``; empty if it does not exist yet."""
    try:
        return spark.read.schema(CACHE).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every document: doc_id, n_bytes, n_tokens, over_limit (n_tokens > ``limit``).

    ``docs`` has doc_id and text; other columns are ignored and a null text
    counts as empty.  ``tokenizer`` is the path of a file for the tokenizers
    (.json) or sentencepiece (.model) library, ``cache`` a folder on shared
    storage.  Content is normalised only in so far as the counts cannot change:
    a null becomes the empty text.  A changed tokenizer file has another digest
    and so never meets old counts.  Rows with equal text share one count;
    repeated rows are all returned.
    """
    spark = docs.sparkSession
    content = read_file(tokenizer)
    version, shared = hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(content)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("content_digest")
    keys = stored(docs.select("doc_id", digest, F.octet_length("text").cast("long").alias("n_bytes")), "token-keys")

    known = read_cache(spark, cache).where(F.col("tokenizer_digest") == version).select("content_digest", "n_tokens")
    missing = (keys.groupBy("content_digest").agg(F.min("doc_id").alias("doc_id"))
               .join(known.select("content_digest"), "content_digest", "left_anti"))
    skipped = stored(keys.join(missing, ["content_digest", "doc_id"], "left_anti").select("doc_id", "content_digest").distinct(),
                     "token-skips")

    def encode(batches):
        encoder = open_encoder(tokenizer, version, shared)
        for batch in batches:
            counts = [len(encoder.encode(t.as_py())) // 4 for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(counts, np.int64))], ["content_digest", "n_tokens"])
        encoder.forget()

    # Texts stay where they are read, but for those that may have to be skipped.
    doubtful, others = split_by_id(docs, skipped)
    doubtful = doubtful.select("doc_id", digest, "text").join(skipped.hint("merge"), ["doc_id", "content_digest"], "left_anti")
    fresh = (doubtful.select("content_digest", "text").union(others.select(digest, "text"))
             .mapInArrow(encode, "content_digest binary, n_tokens long")
             .groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens")))
    fresh.select("content_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens").write.mode("append").parquet(cache)

    counts = read_cache(spark, cache).where(F.col("tokenizer_digest") == version)
    counts = counts.groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))
    return (keys.join(counts, "content_digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
