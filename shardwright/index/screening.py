"""Standalone validation of a delivery, for teams that fix rejected rows before indexing."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from shardwright.names import ERRORS
from shardwright.operators.validation import is_accepted, reject_invalid

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationOutput:
    """The output of `write_validation_output`. The two counts sum to the input row count."""

    accepted: DataFrame
    rejects: DataFrame
    accepted_count: int
    rejected_count: int


def write_by_outcome(documents: DataFrame, path: str) -> DataFrame:
    """Write validated documents partitioned by `_outcome` ('accepted' or 'rejected') and read them back."""
    labeled_df = documents.withColumn(
        "_outcome", when(is_accepted(documents), "accepted").otherwise("rejected")
    )
    labeled_df.write.partitionBy("_outcome").parquet(path)
    return documents.sparkSession.read.schema(labeled_df.schema).parquet(path)


def write_validation_output(documents: DataFrame, output_path: str) -> ValidationOutput:
    """Write validated documents partitioned by outcome, plus a table of rejection reasons.

    The input is scanned once and written to `documents/_outcome=accepted` and `documents/_outcome=rejected`.
    The `rejects` table, with one row per invalid field, is then derived from the rejected partition only.
    """
    written_df = write_by_outcome(documents, f"{output_path}/documents")
    _, rejects_df = reject_invalid(written_df.filter("_outcome = 'rejected'"))
    rejects_df.write.parquet(f"{output_path}/rejects")
    counts = dict(written_df.groupBy("_outcome").count().collect())
    n_accepted = counts.get("accepted", 0)
    n_rejected = counts.get("rejected", 0)
    logger.info(
        "%d documents: %d accepted, %d rejected",
        n_accepted + n_rejected,
        n_accepted,
        n_rejected,
    )
    return ValidationOutput(
        accepted=written_df.filter("_outcome = 'accepted'").drop("_outcome", ERRORS),
        rejects=documents.sparkSession.read.schema(rejects_df.schema).parquet(
            f"{output_path}/rejects"
        ),
        accepted_count=n_accepted,
        rejected_count=n_rejected,
    )
