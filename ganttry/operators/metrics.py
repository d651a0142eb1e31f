"""Evaluation metrics for regression and classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, lit, sqrt, struct

from ganttry.functions.core import ColumnLike, column

SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def rmse(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(F.pow(column(label) - column(prediction), 2)))


def classification_report(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support, ignoring rows with a null label or prediction.

    `row_kind` is 'class' for per-class rows, and 'accuracy', 'macro avg' or 'weighted avg' for the
    three summary rows, whose `label` is empty. 0/0 is reported as 0. Each `by` group gets its own
    report.
    """
    pairs = df.select(
        *by,
        column(label).cast("string").alias("truth"),
        column(prediction).cast("string").alias("guess"),
    ).dropna(subset=["truth", "guess"])
    unpivot_expr = "posexplode(array(truth, guess)) AS (side, label)"
    class_counts = (
        pairs.selectExpr(*by, "truth = guess AS hit", unpivot_expr)
        .groupBy(*by, "label")
        .agg(
            expr("count_if(side = 0) AS support"),
            expr("count_if(side = 1) AS guesses"),
            expr("count_if(side = 0 AND hit) AS hits"),
        )
    )
    class_scores = class_counts.selectExpr(
        "*",
        "nvl(try_divide(hits, guesses), 0) AS precision_score",
        "nvl(try_divide(hits, support), 0) AS recall_score",
        "2 * hits / (guesses + support) AS f1_score",
    )
    summaries = class_scores.groupBy(*by).agg(array(*_summary_rows()).alias("rows"))
    return class_scores.selectExpr(
        *by, "'class' AS row_kind", "label", *SCORE_COLUMNS, "support"
    ).unionByName(summaries.selectExpr(*by, "inline(rows)"))


def _summary_rows() -> list[Column]:
    """Build one struct of aggregates over the per-class rows for each summary row."""
    formulas = {
        "accuracy": "try_divide(sum(hits), sum(support))",
        "macro avg": "avg({score})",
        "weighted avg": "try_divide(sum({score} * support), sum(support))",
    }
    return [
        struct(
            lit(row_kind).alias("row_kind"),
            lit("").alias("label"),
            *(
                expr(f"nvl({formula.format(score=score)}, 0) AS {score}")
                for score in SCORE_COLUMNS
            ),
            expr("nvl(sum(support), 0) AS support"),
        )
        for row_kind, formula in formulas.items()
    ]
