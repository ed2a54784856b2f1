"""Training of match models on resolved reviews."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuloom.functions import text
from skuloom.functions.similarity import name_similarity
from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.jobs import job
from skuloom.matching import rules
from skuloom.plans.reviews import CANDIDATE_IDS, NO_MATCH, side_by_side
from skuloom.scratch import run_concurrently, materialize, output_folder
from skuloom.sources.tables import read_tables

SIGNALS = ("same_sku", "same_maker_sku", "brand_conflict", "name_similarity")

# Product pair features for the suggestion model: feature name -> SQL expression.
FEATURES = {
    **{signal: signal for signal in SIGNALS},
    "close_name": f"greatest(name_similarity - {rules.STANDARD.min_similarity}D, 0) * 4",
    "equal_name": "name_similarity = 1",
    "same_brand": "subject.brand = candidate.brand",
    "unknown_product": "subject IS NULL OR candidate IS NULL",
    "listed_first": "place = 0",
}

NUM_FOLDS = 3

_IS_LABELLED = f"""coalesce(decision = 'resolved' AND
    (resolution = '{NO_MATCH}' OR array_contains({CANDIDATE_IDS}, resolution)), false)"""

# L2 regularization strength: loss = mean log loss + _REG_PARAM * sum of squared weights.
_REG_PARAM = 0.0005


def with_signals(pairs: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` to product pairs as numeric columns, using zero where unknown."""
    name_exprs = {
        f"{side}_name": text.fold_case(f"coalesce({side}.name, '')")
        for side in ("subject", "candidate")
    }
    evidence = rules.key_evidence("subject", "candidate")
    flag_exprs = {
        name: f"IF({condition}, 1D, 0D)" for name, condition in evidence.items()
    }
    return with_column_exprs(pairs, **name_exprs, **flag_exprs).withColumn(
        "name_similarity", name_similarity(*name_exprs)
    )


def fit(
    examples: DataFrame, feature_columns: Sequence[str], tolerance: float
) -> LogisticRegressionModel:
    """Fit a logistic regression on unscaled features. Requires ``label`` and ``weight`` columns."""
    training_df = examples.select(
        "label", "weight", array_to_vector(F.array(*feature_columns)).alias("x")
    )
    return LogisticRegression(
        featuresCol="x",
        weightCol="weight",
        regParam=2 * _REG_PARAM,
        standardization=False,
        tol=tolerance,
        maxIter=500,
    ).fit(training_df)


@job
def learn_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn match signal weights from resolved reviews to compare with the configured weights."""
    reviews, products = read_tables(
        spark, data_dir, "stored_reviews", "stored_products"
    )
    pairs = side_by_side(reviews.filter(_IS_LABELLED), products)
    complete_pairs = with_signals(
        pairs.filter("subject IS NOT NULL AND candidate IS NOT NULL")
    )
    labelled = with_column_exprs(
        complete_pairs, label="double(candidate_id = resolution)"
    )
    examples = materialize(
        aggregate_by(labelled, [*SIGNALS, "label"], weight="count(*)")
    )
    example_count, has_both_labels = examples.selectExpr(
        "sum(weight)", "min(label) < max(label)"
    ).first()
    if not has_both_labels:
        return spark.createDataFrame([], "term STRING, weight DOUBLE, examples BIGINT")
    model = fit(examples, SIGNALS, tolerance=1e-9)
    weights = zip(
        (*SIGNALS, "intercept"), (*model.coefficients, model.intercept), strict=True
    )
    values_sql = ", ".join(
        f"('{term}', {weight}D, {example_count}L)" for term, weight in weights
    )
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS weights(term, weight, examples)"
    )


def build_pair_features(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return the review columns with each ``candidate_id``, its index ``place`` and ``FEATURES``."""
    review_columns = [column for column in reviews.columns if column != "candidates"]
    feature_exprs = (
        f"coalesce(double({expr}), 0) AS {name}" for name, expr in FEATURES.items()
    )
    pairs = with_signals(side_by_side(reviews, products))
    return pairs.selectExpr(*review_columns, "candidate_id", "place", *feature_exprs)


def match_probability(model: LogisticRegressionModel | None) -> str:
    """Return a SQL expression for a pair's match probability, or zero if ``model`` is None.

    Weights are rounded to six decimals to hide floating-point noise from training's summation order.
    """
    if model is None:
        return "0D"
    weights = zip(FEATURES, model.coefficients, strict=True)
    margin = " + ".join(f"{weight:.6f}D * {feature}" for feature, weight in weights)
    return f"1 / (1 + exp(-({model.intercept:.6f}D + {margin})))"


def with_suggestions(
    reviews: DataFrame, pairs: DataFrame, probability_expr: str
) -> DataFrame:
    """Add each review's most likely resolution as ``suggestion``, with its ``confidence``.

    At most one candidate is correct, so the no-match probability is that of all being incorrect.
    """
    odds = with_column_exprs(
        pairs, odds=f"1 / (1 - least({probability_expr}, 0.999999D)) - 1"
    )
    best_candidates = aggregate_by(
        odds,
        ["review_id"],
        best="max((odds, -place AS earlier, candidate_id))",
        total="sum(odds)",
    )
    return reviews.join(best_candidates, "review_id", "left").selectExpr(
        *reviews.columns,
        f"IF(best.odds > 1, best.candidate_id, '{NO_MATCH}') AS suggestion",
        "bround(greatest(best.odds, 1) / (1 + coalesce(total, 0)), 6) AS confidence",
    )


def suggest_with_saved_model(
    reviews: DataFrame, products: DataFrame, model_dir: str
) -> DataFrame:
    """Suggest resolutions for new reviews using the model saved by ``suggest_resolutions``."""
    model = LogisticRegressionModel.load(model_dir)
    return with_suggestions(
        reviews, build_pair_features(reviews, products), match_probability(model)
    )


@job
def suggest_resolutions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a resolution for every review for manual confirmation, without applying it.

    Source keys are hashed into cross-validation folds, and each labelled review is scored by the
    model trained without its fold. The model trained on all labels scores the remaining reviews
    and is saved under ``model``; the held-out accuracy is written under ``accuracy``.
    """
    stored_reviews, products = read_tables(
        spark, data_dir, "stored_reviews", "stored_products"
    )
    fold_expr = f"IF(labelled, pmod(xxhash64(source_key), {NUM_FOLDS}), {NUM_FOLDS})"
    reviews = with_column_exprs(
        with_column_exprs(stored_reviews, labelled=_IS_LABELLED), fold=fold_expr
    )
    pairs = materialize(build_pair_features(reviews, products))
    labelled = with_column_exprs(
        pairs.filter("labelled"), label="double(candidate_id = resolution)"
    )
    examples = materialize(
        aggregate_by(labelled, ["fold", *FEATURES, "label"], weight="count(*)")
    )
    fold_labels = examples.select("fold", "label").distinct().collect()

    def train_excluding_fold(held_out_fold: int) -> LogisticRegressionModel | None:
        if len({row.label for row in fold_labels if row.fold != held_out_fold}) < 2:
            return None
        return fit(
            examples.filter(f"fold <> {held_out_fold}"), list(FEATURES), tolerance=1e-4
        )

    models = run_concurrently(
        spark, *(partial(train_excluding_fold, fold) for fold in range(NUM_FOLDS + 1))
    )
    when_clauses = " ".join(
        f"WHEN {fold} THEN {match_probability(model)}"
        for fold, model in enumerate(models)
    )
    suggestions = materialize(
        with_suggestions(reviews, pairs, f"CASE fold {when_clauses} END")
    )

    output_path = output_folder(spark, output_dir)
    accuracy = suggestions.filter("labelled").selectExpr(
        "count(*) AS held_out_reviews",
        "avg(int(suggestion = resolution)) AS accuracy",
        f"avg(int(resolution = '{NO_MATCH}')) AS always_no_match",
        f"avg(int(resolution <=> get({CANDIDATE_IDS}, 0))) AS always_first_candidate",
    )
    write_tasks = [partial(accuracy.write.json, f"{output_path}/accuracy")]
    if models[NUM_FOLDS] is not None:
        write_tasks.append(partial(models[NUM_FOLDS].save, f"{output_path}/model"))
    run_concurrently(spark, *write_tasks)
    return suggestions.select("review_id", "labelled", "suggestion", "confidence")
