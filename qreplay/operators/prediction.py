"""Learning from past replay outcomes which statements are likely to fail.

The model is an empirical-Bayes failure rate per statement *shape*: the
statement with ``EXPLAIN``, comments, literals and numbers normalised away,
lower-cased, with runs of whitespace collapsed.  Each shape's rate is shrunk
towards its statement type's rate, which is shrunk towards the overall rate
(Beta priors of strength ``prior``), so rare shapes borrow strength and
unseen shapes fall back to their type.  Training and scoring are grouped
aggregates and joins; nothing leaves Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qreplay.functions.sqltext import statement_type, strip_comments, without_explain


def statement_shape(text) -> Column:
    """A statement with literals, numbers and bind placeholders replaced by
    ``?``, comments removed, lower-cased and whitespace collapsed.  A doubled
    quote belongs to its literal, and digits in a name to the name."""
    t = strip_comments(without_explain(text))
    t = F.regexp_replace(t, r"'(?:[^']++|'')*+'", "?")
    t = F.regexp_replace(t, r"\$\d+", "?")
    t = F.regexp_replace(t, r"(?<![\p{L}\p{N}_])[-+]?[0-9]+(?:\.[0-9]+)?(?![\p{L}\p{N}_])", "?")
    t = F.regexp_replace(F.lower(t), r"\s+", " ")
    return F.trim(t)


def _type_of(text) -> Column:
    """The statement's type, the same way for training and scoring."""
    return statement_type(strip_comments(without_explain(text)))


def train(results: DataFrame, prior: float = 5.0) -> tuple[DataFrame, DataFrame, float]:
    """Fit shape and type failure rates from results.

    Returns (shape_rates, type_rates, overall_rate).  ``success`` NULL counts
    as a failure, as in run statistics.
    """
    failed = (~F.coalesce(F.col("success"), F.lit(False))).cast("long")
    base = results.select(
        statement_shape("statement").alias("shape"),
        _type_of("statement").alias("statement_type"),
        failed.alias("failed"),
    )
    overall_row = base.agg(F.avg("failed")).first()[0]
    overall = float(overall_row) if overall_row is not None else 0.0
    types = base.groupBy("statement_type").agg(F.count(F.lit(1)).alias("t_n"), F.sum("failed").alias("t_f"))
    types = types.withColumn("type_rate", (F.col("t_f") + F.lit(prior * overall)) / (F.col("t_n") + F.lit(prior)))
    shapes = base.groupBy("shape").agg(
        F.min("statement_type").alias("statement_type"), F.count(F.lit(1)).alias("evidence"), F.sum("failed").alias("s_f")
    )
    shapes = shapes.join(types.select("statement_type", "type_rate"), "statement_type", "left").select(
        "shape",
        "statement_type",
        "evidence",
        ((F.col("s_f") + F.lit(prior) * F.coalesce("type_rate", F.lit(overall))) / (F.col("evidence") + F.lit(prior))).alias(
            "shape_rate"
        ),
    )
    return shapes, types.select("statement_type", "type_rate"), overall


def score(statements: DataFrame, shapes: DataFrame, types: DataFrame, overall: float, text: str = "statement") -> DataFrame:
    """Add ``shape``, ``statement_type``, ``evidence`` and
    ``failure_probability`` to each statement."""
    s = statements.withColumn("shape", statement_shape(text)).withColumn(
        "statement_type", _type_of(text)
    )
    s = s.join(shapes.select("shape", "evidence", "shape_rate"), "shape", "left")
    s = s.join(types, "statement_type", "left")
    prob = F.coalesce(F.col("shape_rate"), F.col("type_rate"), F.lit(overall))
    return s.withColumn("evidence", F.coalesce("evidence", F.lit(0)).cast("long")).withColumn(
        "failure_probability", prob
    ).drop("shape_rate", "type_rate")


def holdout_accuracy(results: DataFrame, split_at, prior: float = 5.0) -> dict:
    """Train on runs before ``split_at``, test on the rest: accuracy at a 0.5
    threshold, the base rate, and the failure rate among the top-scored
    fifth versus overall."""
    train_rows = results.where(F.col("run_timestamp") < F.lit(split_at))
    test_rows = results.where(F.col("run_timestamp") >= F.lit(split_at))
    shapes, types, overall = train(train_rows, prior)
    scored = score(test_rows, shapes, types, overall)
    actual = (~F.coalesce(F.col("success"), F.lit(False))).cast("int")
    pred = (F.col("failure_probability") >= 0.5).cast("int")
    m = scored.agg(
        F.avg((pred == actual).cast("double")).alias("accuracy"),
        F.avg(actual.cast("double")).alias("base_rate"),
        F.percentile_approx("failure_probability", 0.8, 10000).alias("p80"),
    ).first()
    top = scored.where(F.col("failure_probability") >= F.lit(m.p80)).agg(F.avg(actual.cast("double"))).first()[0]
    return {"accuracy": m.accuracy, "base_rate": m.base_rate, "top_fifth_failure_rate": top}
