"""Success rate estimation from categorical features, with smoothing for rare categories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from tidegate.envelope import field


def estimate_additive_rates(
    examples: DataFrame, label: str, features: Mapping[str, float]
) -> DataFrame:
    """Estimate ``chance``, the probability that ``label`` is true, for each observed combination of ``features``.

    The baseline is the global success rate, or 0.5 if no rows are labelled. Each feature in turn adds the
    mean residual of the row's category. ``features`` maps each feature to a smoothing pseudocount of
    zero-residual examples, so a rare category has little effect and an unseen one has none.
    Rows with a null label are scored but do not contribute to the fit.

    The examples are scanned once; all fitting uses the aggregated counts.
    """
    counts_df = examples.groupBy(*features).agg(
        count(field(label)).alias("_examples"),
        count_if(field(label)).alias("_successes"),
    )
    global_rate = counts_df.agg(
        expr("coalesce(try_divide(sum(_successes), sum(_examples)), 0.5D)")
    ).scalar()
    rates_df = counts_df.withColumn("chance", global_rate)
    for feature, pseudocount in features.items():
        category_window = Window.partitionBy(feature)
        residual_sum = expr("sum(_successes - _examples * chance)").over(
            category_window
        )
        effect = residual_sum / (F.sum("_examples").over(category_window) + pseudocount)
        rates_df = rates_df.withColumn("chance", field("chance") + effect)
    return rates_df.select(*features, expr("least(greatest(chance, 0), 1) AS chance"))
