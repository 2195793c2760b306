"""Predict payment amounts from their calculation inputs to flag outliers."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.config.layout import Layout
from ordermill.functions.dates import parse_date
from ordermill.functions.numbers import parse_number_if_matches
from ordermill.functions.sql import comma_join
from ordermill.learning.classifiers import IS_HELD_OUT
from ordermill.operators.decoding import RECORD_KEY
from ordermill.operators.records import AMOUNT, extract_record_fields
from ordermill.sources.scratch import checkpointed

IMPLAUSIBLE_FACTOR = 3
# L2 penalty relative to one record's weight: large enough for a unique solution, small enough to preserve rare categories.
RIDGE_PENALTY = 0.01

_INPUTS = {
    "egpt": "61.egpt",
    "leat": "61.leat",
    "zlzr": "61.zlzr",
    "datum": "FT.datum",
    "insurance": "65",
}
_CATEGORICAL_FEATURES = {
    "benefit": "leat",
    "period": "zlzr",
    "month": f"if({parse_date('datum')} IS NULL, '', substr(datum, 1, 6))",
    "insured": "string(insurance IS NOT NULL)",
}


def predict_amounts(segments: DataFrame, layout: Layout) -> DataFrame:
    """Predict the amount of each record with earnings points, and flag actual amounts that are implausible.

    A pension is its points multiplied by one factor each for benefit type, payment period, order month and insurance,
    so the model is log-linear. The regression is fitted on the median of each feature combination, making it robust to
    the outliers it should detect. Every category in the training set gets a factor; unseen categories default to 1.
    """
    feature_exprs = comma_join(
        f"concat('{name}:', {expr})" for name, expr in _CATEGORICAL_FEATURES.items()
    )
    payments = checkpointed(
        extract_record_fields(
            segments, layout, prnr="FT.prnr", amount=AMOUNT, **_INPUTS
        )
        .selectExpr(
            *RECORD_KEY,
            f"if({IS_HELD_OUT}, 'test', 'train') AS row_role",
            "amount",
            f"{parse_number_if_matches('egpt', '[0-9]{7}')} AS points",
            f"array({feature_exprs}) AS traits",
        )
        .filter("amount > 0 AND points > 0")
    )
    medians = checkpointed(
        payments.filter("row_role = 'train'")
        .groupBy("traits")
        .agg(
            F.expr("percentile_approx(ln(amount / points), 0.5) AS label"),
            F.expr("count(*) AS weight"),
        )
    )
    combination_count, record_count = medians.selectExpr(
        "count(*)", "sum(weight)"
    ).first()
    if not combination_count:
        predictions = payments.selectExpr("*", "0D AS prediction")
    else:
        stages = [
            CountVectorizer(
                inputCol="traits",
                outputCol="features",
                vocabSize=len(_CATEGORICAL_FEATURES) * combination_count,
            ),
            LinearRegression(
                weightCol="weight",
                regParam=RIDGE_PENALTY / record_count,
                standardization=False,
                solver="l-bfgs",
            ),
        ]
        predictions = Pipeline(stages=stages).fit(medians).transform(payments)
    return predictions.selectExpr(
        *RECORD_KEY, "row_role", "amount", "points * exp(prediction) AS predicted"
    ).selectExpr(
        "*",
        f"amount > {IMPLAUSIBLE_FACTOR} * predicted OR amount < predicted / {IMPLAUSIBLE_FACTOR} AS implausible",
    )
