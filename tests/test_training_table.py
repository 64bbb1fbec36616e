"""The outcome model's training table is derived once and then read from its stored copy."""

from __future__ import annotations

from cograph.operators.models import model_metrics, train_outcome_model
from cograph.operators.records import MEASURES


def test_rows_are_derived_once(spark):
    derived = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            derived.add(batch.num_rows)
            yield batch

    rows = spark.range(600).selectExpr("id AS row_no", "id div 5 AS match_id", *[f"CAST(id * {i} % 17 AS DOUBLE) AS {m}" for i, m in enumerate(MEASURES, 1)],
                                       "CAST(id % 17 > 8 AS DOUBLE) AS label")
    metrics = model_metrics(train_outcome_model(rows.mapInArrow(counted, rows.schema), max_iter=2)).first()
    assert metrics.train_rows + metrics.test_rows == 600 and metrics.train_accuracy > 0.9
    assert derived.value == 600
