"""Learning to rank: ridge regression that predicts relevance grades from candidate features."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import post_text, tokens
from postlake.scaling import MeasuredFrame

MAX_GRADE = 3.0
RIDGE_PENALTY = 0.01

# The hybrid score only uses scores scaled per query. Raw scores capture absolute match quality.
FEATURES = {
    "hybrid": "hybrid",
    "cosine_norm": "cosine_norm",
    "cosine": "least(greatest(cosine, -1), 1)",
    "log_density": "ln(bm25 + 0.001)",
    "damped_density": "log1p(bm25)",
    "log_terms": "ln(n_terms)",
    "log_length": "log1p(n_tokens)",
    "log_score": "log1p(greatest(score, 0))",
}


def add_feature_inputs(
    candidates: DataFrame, posts: DataFrame, queries: MeasuredFrame
) -> DataFrame:
    """Enrich fused candidates with the post and query columns that ``FEATURES`` requires."""
    post_features = posts.select(
        "post_id", "score", F.size(tokens(post_text())).alias("n_tokens")
    )
    enriched = queries.join_to(candidates.join(post_features, "post_id"), "query_id")
    return enriched.withColumn("n_terms", F.size("terms")).drop("terms")


def fit(examples: DataFrame) -> dict[str, float]:
    """Fit a ridge regression on ``gain`` and return the ``intercept`` and feature weights.

    Falls back to the hybrid score if there are no training examples.
    """
    if examples.isEmpty():
        return {"intercept": 0.0, "hybrid": MAX_GRADE}
    features = array_to_vector(F.expr(f"array({', '.join(FEATURES.values())})"))
    regression = LinearRegression(
        labelCol="gain", regParam=RIDGE_PENALTY, solver="normal"
    )
    model = regression.fit(examples.select(features.alias("features"), "gain"))
    weights = model.coefficients.toArray().tolist()
    return {"intercept": model.intercept, **dict(zip(FEATURES, weights))}


def rerank(candidates: DataFrame, model: dict[str, float]) -> DataFrame:
    """Add ``predicted_grade``, and rank each query's candidates by it."""
    weighted_features = (
        f"{weight!r}D * {FEATURES.get(name, 1)}" for name, weight in model.items()
    )
    grade = F.expr(
        f"least(greatest({' + '.join(weighted_features)}, 0D), {MAX_GRADE}D)"
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("predicted_grade"), "post_id"
    )
    return candidates.withColumn("predicted_grade", grade).withColumn(
        "rank", F.row_number().over(rank_window)
    )
