"""Issue triage classifiers trained on the full text of historical issues."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    isnotnull,
    lit,
    log,
    lower,
    regexp_extract_all,
)

from tideweir.functions.text import normalize_ascii_key
from tideweir.functions.times import utc_timestamp_literal
from tideweir.session import new_scratch_path, materialize, materialize_with_metrics
from tideweir.tracker.tables import InputTables

ISSUE_KINDS = ("bug", "enhancement", "question", "documentation")

_START_TOKEN = "<start>"

# Size of the closure model's hashed feature vector.
_N_FEATURES = 1 << 16

# Precision of the Gaussian prior on each weight. The equivalent L2 penalty shrinks as the training set grows.
_PRIOR_PRECISION = 50.0


def suggest_issue_label(
    spark: SparkSession, data_dir: str, *, train_cutoff: datetime = datetime(2024, 5, 1)
) -> DataFrame:
    """Predict the kind of each issue created at or after ``train_cutoff``, using naive Bayes on earlier issues' text.

    ``known_kind`` is the ground truth, set only when the issue's labels match exactly one kind.
    """
    tables = InputTables(spark, data_dir)
    known_kinds = materialize(
        tables["issues__labels"]
        .select(
            col("_parent_id").alias("id"), normalize_ascii_key("name").alias("kind")
        )
        .where(col("kind").isin(*ISSUE_KINDS))
        .groupBy("id")
        .agg(F.expr("if(min(kind) = max(kind), min(kind), NULL) AS known_kind"))
    )
    issues = (
        tables["issues"]
        .withColumn("tokens", array_distinct(_tokenize()))
        .join(known_kinds, "id", "left")
    )
    train_df = issues.where(
        (col("created_at") < utc_timestamp_literal(train_cutoff))
        & isnotnull("known_kind")
    )
    scoring_df = issues.where(col("created_at") >= utc_timestamp_literal(train_cutoff))
    return _classify_naive_bayes(
        train_df,
        scoring_df.select("id", "known_kind", explode("tokens").alias("token")),
    )


def _classify_naive_bayes(train_df: DataFrame, issue_tokens: DataFrame) -> DataFrame:
    """Classify issues with naive Bayes. Token counts per kind are joined in, so vocabulary size is not limited."""
    count_exprs = [
        count_if(col("known_kind") == kind).alias(kind) for kind in ISSUE_KINDS
    ]
    token_counts, totals = materialize_with_metrics(
        train_df.select("known_kind", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(*count_exprs),
        vocabulary=F.expr("greatest(count(*), 1)"),
        **{
            f"tokens_{kind}": F.expr(f"coalesce(sum({kind}), 0)")
            for kind in ISSUE_KINDS
        },
        **{
            f"issues_{kind}": F.expr(f"max(if(token = '{_START_TOKEN}', {kind}, 0))")
            for kind in ISSUE_KINDS
        },
    )

    def log_likelihood(kind: str) -> Column:
        """Return the Laplace-smoothed log-likelihood plus the log prior, ignoring out-of-vocabulary tokens."""
        token_log_prob = log(
            (col(kind) + 1) / (totals[f"tokens_{kind}"] + totals["vocabulary"])
        )
        return coalesce(F.sum(token_log_prob), lit(0.0)) + math.log(
            totals[f"issues_{kind}"] or 1
        )

    kinds = [kind for kind in ISSUE_KINDS if totals[f"issues_{kind}"]] or list(
        ISSUE_KINDS
    )
    scored = (
        issue_tokens.join(token_counts, "token", "left")
        .groupBy("id", "known_kind")
        .agg(
            array(*(F.round(log_likelihood(kind), 9) for kind in kinds)).alias("scores")
        )
    )
    return scored.select(
        "id",
        "known_kind",
        lit(kinds)[F.expr("int(array_position(scores, array_max(scores))) - 1")].alias(
            "suggested_kind"
        ),
        F.expr(
            "1 / aggregate(scores, 0D, (total, score) -> total + exp(score - array_max(scores))) AS confidence"
        ),
    )


def predict_issue_closure(
    spark: SparkSession,
    data_dir: str,
    *,
    train_cutoff: datetime = datetime(2024, 3, 1),
    start: datetime = datetime(2024, 4, 1),
    end: datetime = datetime(2024, 6, 1),
    location: str | None = None,
) -> DataFrame:
    """Predict the probability that each issue created in ``[start, end)`` is closed within 30 days.

    The logistic regression uses only features available when an issue is opened: its text, author,
    repository and whether it is a pull request. To avoid data leakage, ``start`` should be at least
    30 days after ``train_cutoff``, so that all training labels are known by then.
    """
    is_closed = F.expr(
        "(closed_at BETWEEN created_at AND created_at + INTERVAL 30 DAYS) IS TRUE"
    )
    tokens = _tokenize(
        "repo_id",
        "user__id",
        "user__type",
        "author_association",
        "pull_request__url IS NULL",
    )
    issues = InputTables(spark, data_dir)["issues"].withColumns(
        {"closed_in_30_days": is_closed, "tokens": tokens}
    )
    issues = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_N_FEATURES, binary=True
    ).transform(issues)
    train_df = issues.where(
        col("created_at") < utc_timestamp_literal(train_cutoff)
    ).withColumn("label", is_closed.cast("double"))
    scoring_df = issues.where(
        (col("created_at") >= utc_timestamp_literal(start))
        & (col("created_at") < utc_timestamp_literal(end))
    )

    n_train, n_closed = train_df.selectExpr(
        "count(*)", "count_if(closed_in_30_days)"
    ).first()
    if n_closed in (0, n_train):
        probability = lit((n_closed + 1) / (n_train + 2))
    else:
        estimator = LogisticRegression(
            regParam=_PRIOR_PRECISION / n_train,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        # Save and reload before scoring: a freshly fitted model would serialize its SparkSession to the executors.
        location = location or new_scratch_path(spark, "closure-model")
        estimator.fit(train_df).save(location)
        scoring_df = LogisticRegressionModel.load(location).transform(scoring_df)
        probability = vector_to_array("probability")[1]
    return scoring_df.select(
        "id", "closed_in_30_days", probability.alias("probability")
    )


def _tokenize(*feature_exprs: str) -> Column:
    """Tokenize an issue's title and body into Unicode words, adding one token per SQL expression in ``feature_exprs``.

    Every issue also gets a start token, so the count of that token equals the number of issues.
    """
    words = regexp_extract_all(
        lower(concat_ws(" ", "title", "body")), lit(r"[\p{L}\p{N}]+"), 0
    )
    feature_tokens = [
        F.expr(f"concat_ws('=', '{expr}', string({expr}))") for expr in feature_exprs
    ]
    return concat(array(lit(_START_TOKEN), *feature_tokens), words)
