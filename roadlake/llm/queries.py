"""Named jobs over a folder of text tables: each runs one operator over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm import byte_bpe, language_id, line_dedup, ngram_join, packing, personal_data, permutation_index
from roadlake.llm import quality_rules, sentence_dedup, token_counts, warc, whitening
from roadlake.llm.tokenizer_files import tokenizer_path
from roadlake.session import new_run_folder
from roadlake.sources.tables import read_table


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other?  Four-word shingles, Jaccard similarity of at least 0.85."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where do documents hold personal data?"""
    return personal_data.personal_data_report(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Into which training sequence of 2048 tokens does every piece of a document go?"""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.drop("ids")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte-level BPE and decode it again: number of tokens and digests of ids and bytes."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(read_table(spark, folder, "documents"), ranks), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens has every document, and is it longer than 1024?  Starts with an empty cache."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                     new_run_folder(spark, "token-counts"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """In which language is every document?  Learned from the labels of three quarters of all documents."""
    docs = read_table(spark, folder, "documents")
    profiles = language_id.learn_profiles(docs.where(~language_id.held_out("doc_id")))
    found = language_id.identify_language(docs, profiles)
    return found.select("doc_id", language_id.held_out("doc_id").alias("held_out"), "lang_pred", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th vector."""
    vectors = read_table(spark, folder, "embeddings")
    return permutation_index.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without multi-line passages that another document has too."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of sentences that another document has too."""
    return sentence_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document and whether the quality policy keeps it."""
    judged = quality_rules.apply_policy(quality_rules.quality_ledger(read_table(spark, folder, "documents")))
    base_failed = F.col("failed").bitwiseAND(F.lit(quality_rules.BASE_POLICY.mask)) != 0
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), "kept", "failed")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 32 directions in which all of them vary most, uncorrelated and of unit variance."""
    return whitening.whitened_components(read_table(spark, folder, "embeddings"), k=32)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to WARC archives, equal ones once, and read them back from there."""
    archives = new_run_folder(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.archived_pages(spark, archives)
