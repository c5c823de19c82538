"""Each operator applied to a whole table of a data folder.

A data folder holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id,
quality) and ``embeddings`` (vec_id, embedding) as Parquet. The results carry
digests in place of texts and token ids, so that two runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.best_fit import pack_whole_documents
from tripflow.llm.bpe_codec import encode_and_decode
from tripflow.llm.bpe_model import vocabulary_text
from tripflow.llm.line_templates import drop_recurring_lines
from tripflow.llm.minhash import near_duplicates
from tripflow.llm.packing import pack_documents
from tripflow.llm.periodic_runs import periodic_runs, strongest_run
from tripflow.llm.personal_data import find_personal_data
from tripflow.llm.pivots import near_duplicate_vectors
from tripflow.llm.quality_classifier import quality_scores
from tripflow.llm.rule_anomalies import rule_verdicts
from tripflow.llm.staging import Staging
from tripflow.llm.token_counts import count_tokens
from tripflow.llm.token_files import read_token_files, with_checksum, write_token_files
from tripflow.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
FILE_END_ID = 0
SEQUENCE_END_ID = 2
DOCUMENT_END_ID = 1
CONTEXT_TOKENS = 1024
MIN_QUALITY = 0.3
FOLDS = 5


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text per document."""
    encoded = encode_and_decode(read_table(spark, data_dir, "documents"), vocabulary_text(WORD_VOCABULARY))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document, as spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone",
        F.sha2("base_spans", 256).alias("base_sha256"), "spans",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and describe each from what is read back."""
    path = Staging(spark, "token-files").folder
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, path, vocabulary_text(BYTE_VOCABULARY), FILE_END_ID)
    return with_checksum(read_token_files(spark, path))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates each vector belongs to."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in ``FOLDS`` is kept from training, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learnt from the labels that aren't held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scores = quality_scores(read_table(spark, data_dir, "documents"), labels)
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of each document and whether it is kept."""
    verdicts = rule_verdicts(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "path",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and whether it exceeds a model's context."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary_text(BYTE_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines that recur elsewhere, and those lines' numbers."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs, dropped_col="dropped_lines")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), vocabulary_text(WORD_VOCABULARY), SEQUENCE_END_ID
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def repetition_report(docs: DataFrame) -> DataFrame:
    """How often each document repeats itself, its strongest run, and digests of both results."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), strongest_run(F.col("runs")).alias("best"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    exponent = F.expr("1000 * best.length div best.period")
    return found.select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period", exponent.alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )


def best_fit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document, cut only if too long, lies in the fewest training sequences."""
    pieces = pack_whole_documents(
        read_table(spark, data_dir, "documents"), vocabulary_text(WORD_VOCABULARY), DOCUMENT_END_ID
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "sequence_id", "offset"
    )
