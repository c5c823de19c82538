"""Document quality from gradient-boosted trees over text statistics.

The statistics of all documents are computed once and stored. The trees learn
from a bounded sample of the labelled ones and then score every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.staging import Staging
from tripflow.llm.text_statistics import FEATURES, document_statistics
from tripflow.llm.trees import fit_boosted_trees

MAX_TRAINING_ROWS = 50_000


def labelled_sample(
    statistics: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of about ``max_rows`` labelled documents at most.

    Rows are chosen by a hash of their id, so a run can be repeated.
    """
    known = labels.where(F.col(label_col).isNotNull()).groupBy("doc_id").agg(
        F.max(label_col).alias("label")
    )
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = statistics.join(chosen, "doc_id").orderBy("doc_id").select("features", "label").toPandas()
    features = np.array(rows["features"].tolist(), np.float64).reshape(-1, len(FEATURES))
    return features, rows["label"].to_numpy(np.float64)


def quality_scores(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 likelier) per document.

    ``labels`` holds ``doc_id`` and a 0/1 column and should leave out the rows
    meant for testing. Empty and NULL texts are scored from all-zero statistics.
    Without labels every score is 0.5.
    """
    staging = Staging(docs.sparkSession, "quality-scores")
    statistics = staging.table(
        document_statistics(docs, id_col, text_col).select("doc_id", "features"), "statistics"
    )
    model = fit_boosted_trees(*labelled_sample(statistics, labels, label_col, max_training_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(model.score(rows))], ["doc_id", "score"]
                )

    kind = statistics.schema["doc_id"].dataType.simpleString()
    return statistics.mapInArrow(run, f"doc_id {kind}, score double")
