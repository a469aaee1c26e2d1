"""Evaluation of price estimates on held-out rows."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from quotemill.workspace import pin

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """Model predictions and the mean absolute log errors on rows that have an `actual` price."""

    rows: DataFrame
    held_out_rows: int
    model_error: float | None
    baseline_error: float | None


def evaluate(predictions: DataFrame, prediction_column: str) -> Evaluation:
    """Materialise the predictions, score `prediction_column` and `baseline` against `actual`, and log the errors."""
    predictions = pin(predictions)
    errors = [
        avg(F.abs(F.log(col(column) / col("actual"))))
        for column in (prediction_column, "baseline")
    ]
    evaluation = Evaluation(
        predictions, *predictions.agg(count("actual"), *errors).first()
    )
    log.info(
        "Mean absolute log error on %d held-out rows: model %s, baseline %s",
        *evaluation[1:]
    )
    return evaluation
