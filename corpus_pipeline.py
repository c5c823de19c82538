"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (session, documents, data folder). Its result is
written as Parquet and read again as the next stage's documents, so a failure
costs one stage. All stages but the last return the columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.bpe_model import vocabulary_text
from tripflow.llm.line_templates import drop_recurring_lines
from tripflow.llm.minhash import near_duplicates
from tripflow.llm.packing import pack_documents
from tripflow.llm.personal_data import redact_personal_data
from tripflow.llm.quality_classifier import quality_scores
from tripflow.llm.queries import MIN_QUALITY, SEQUENCE_END_ID, WORD_VOCABULARY
from tripflow.llm.staging import Staging, broadcast_ids
from tripflow.sources.tables import read_table


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``n_chars``, where there is one, after a change of the texts."""
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        docs = docs.withColumn("n_chars", F.length("text").cast(kind))
    return docs.select(*[f"`{c}`" for c in columns])


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The documents whose ``doc_id`` isn't among ``ids``; those without an id stay.

    The ids are stored and counted first. While they are few, the texts aren't shuffled.
    """
    removed = broadcast_ids(Staging(docs.sparkSession, name).table(ids, "ids"))
    return docs.join(removed, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; NULL texts count as empty."""
    scores = quality_scores(docs, read_table(spark, data_dir, "labels"))
    rejected = scores.where(F.col("score") < MIN_QUALITY).select("doc_id")
    return _without(docs, rejected, "rejected-documents")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    return _with_length(drop_recurring_lines(docs), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; ids have to be distinct."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return _without(docs, copies, "near-copies")


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _with_length(redact_personal_data(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the encoded documents, placed in sequences."""
    return pack_documents(docs, vocabulary_text(WORD_VOCABULARY), SEQUENCE_END_ID)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_boilerplate),
    ("near dedup", keep_one_of_each),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed pieces."""
    staging = Staging(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = staging.table(stage(spark, docs, data_dir), f"stage-{number}")
        staging.drop(f"stage-{number - 1}")
    return docs
