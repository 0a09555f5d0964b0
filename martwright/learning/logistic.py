"""Logistic regression models that are stored as a weights table and scored from that table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.frames import literal_frame, union_all
from martwright.operators.skew import look_up
from martwright.storage.scratch import materialize

_L2_PENALTY = 1e-4
_MAX_LINEAR_SCORE = 40.0

# Number of pseudo-examples used to smooth each level's positive rate toward the overall rate.
_PRIOR_EXAMPLES = 20
_NUM_FOLDS = 5


@dataclass(frozen=True)
class LogisticModel:
    """Predicts the probability of a binary outcome from numeric and categorical features.

    Categorical features of any cardinality are target-encoded as log odds per level. Training uses
    out-of-fold encodings, with folds assigned by hashing the ``row_id`` columns, to prevent target
    leakage from rare levels.
    """

    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    row_id: Sequence[str] = ()

    def fit(self, examples: DataFrame, label: Column) -> DataFrame:
        """Return one fitted ``weight`` per ``feature`` and ``level`` (both null for the intercept).

        ``examples`` is read several times, so it should be materialized.
        """
        spark = examples.sparkSession
        feature_columns = [*self.numeric, *self.categorical]
        labeled_df, encodings = examples.withColumn("label", label.cast("double")), None
        if self.categorical:
            labeled_df, encodings = self._encode(labeled_df)
        labeled_df = labeled_df.select(
            "label", *[F.col(name).cast("double") for name in feature_columns]
        )
        # One pseudo-example per class keeps the fit defined on empty or single-class data.
        prior_df = literal_frame(spark, [(0.0,), (1.0,)], "label double")
        training_df = union_all([labeled_df, prior_df]).fillna(0.0)

        # With so few features, this solver needs far fewer passes than ``LogisticRegression``'s.
        model = GeneralizedLinearRegression(
            family="binomial", regParam=_L2_PENALTY, tol=1e-3
        ).fit(
            VectorAssembler(inputCols=feature_columns, outputCol="features").transform(
                training_df
            )
        )
        coefficients = dict(zip(feature_columns, map(float, model.coefficients)))
        numeric_weights = [
            (None, None, model.intercept),
            *((x, None, coefficients[x]) for x in self.numeric),
        ]
        categorical_weights = [
            encodings.filter(F.col("feature") == name).withColumn(
                "weight", encodings.odds * coefficients[name]
            )
            for name in self.categorical
        ]
        schema = "feature string, level string, weight double"
        return union_all(
            [literal_frame(spark, numeric_weights, schema), *categorical_weights]
        ).drop("odds")

    def score(self, df: DataFrame, weights: DataFrame) -> DataFrame:
        """Add a ``probability`` column using weights from :meth:`fit`. Unseen levels get weight 0."""
        terms = [
            (F.col(row.feature).cast("double") if row.feature else F.lit(1.0))
            * row.weight
            for row in weights.filter("level IS NULL").collect()
        ]
        scored = df
        for name in self.categorical:
            feature_weights = weights.filter(F.col("feature") == name).select(
                "level", "weight"
            )
            scored = look_up(
                scored,
                feature_weights.toDF(name, f"_{name}"),
                name,
                F.hash(*self.row_id),
            )
            terms.append(F.zeroifnull(f"_{name}"))
        odds = F.exp(F.least(sum(terms), F.lit(_MAX_LINEAR_SCORE)))
        return scored.select(*df.columns, (odds / (1 + odds)).alias("probability"))

    def _encode(self, examples: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return out-of-fold target-encoded examples and each level's log odds ratio (``odds``)."""
        (base_rate,) = examples.selectExpr(
            "(coalesce(sum(label), 0) + 1) / (count(*) + 2)"
        ).first()

        def log_odds_ratio(positives: Column, count: Column) -> Column:
            smoothed_rate = (positives + _PRIOR_EXAMPLES * base_rate) / (
                count + _PRIOR_EXAMPLES
            )
            return F.log(
                smoothed_rate / (1 - smoothed_rate) * (1 - base_rate) / base_rate
            )

        examples = examples.withColumn(
            "fold", F.pmod(F.xxhash64(*self.row_id), F.lit(_NUM_FOLDS))
        )
        unpivoted = examples.unpivot(
            ["fold", "label"], list(self.categorical), "feature", "level"
        )
        fold_groups = unpivoted.dropna().groupBy("feature", "level", "fold")
        level_window = Window.partitionBy("feature", "level")
        positives = F.sum("hits").over(level_window)
        count = F.sum("n").over(level_window)
        encodings = materialize(
            fold_groups.agg(F.sum("label").alias("hits"), F.count("*").alias("n"))
            .withColumn("odds", log_odds_ratio(positives, count))
            .withColumn(
                "held_out",
                log_odds_ratio(positives - F.col("hits"), count - F.col("n")),
            )
        )
        for name in self.categorical:
            feature_encodings = encodings.filter(F.col("feature") == name)
            feature_encodings = feature_encodings.select(
                F.struct("level", "fold").alias("_key"), "held_out"
            )
            keyed = examples.withColumn(
                "_key", F.struct(F.col(name).alias("level"), "fold")
            )
            encoded = look_up(keyed, feature_encodings, "_key", F.hash(*self.row_id))
            examples = encoded.withColumn(name, F.col("held_out")).drop(
                "_key", "held_out"
            )
        return (
            materialize(examples),
            encodings.select("feature", "level", "odds").distinct(),
        )
