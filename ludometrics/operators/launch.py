"""Expected success of a game from what is known at its launch.

Text inputs become numbers by target encoding: the mean success of games
with the same value, drawn towards the overall mean where few have it.  A
training row is encoded from the other folds only, so that no row is told
its own success.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import is_finite
from ..session import join, materialize
from .classifiers import split_side

FOLDS = 5
PRIOR_ROWS = 20.0  # weight of the overall mean in a value's encoding
ENCODED = ("genres", "platforms", "categories", "required_age", "developer", "publisher", "release_year", "price_step")
TARGET = "target"
# Largest number of values whose encodings are broadcast; more are joined by a shuffle.
BROADCAST_VALUES = 50_000


def _prepared(listings: DataFrame, *kept: str) -> DataFrame:
    """``app_id``, the inputs as values to encode (release years and whole prices among them), and the ``kept`` columns."""
    year = F.nullif(F.regexp_extract("release_date", r"\b(\d{4})\b", 1), F.lit(""))
    step = F.when(is_finite("price"), F.ceil(F.least("price", F.lit(1e6)))).cast("string")
    known = listings.withColumns({"release_year": year, "price_step": step})
    return known.select("app_id", *ENCODED, F.when(F.col("price") == 0, 1.0).otherwise(0.0).alias("free"), *kept)


@dataclass
class LaunchModel:
    """Encodings of known values, the mean target and the fitted regression."""

    values: DataFrame  # column, value, rows, total, and the same per fold
    mean: float
    regression: LinearRegressionModel | None = None

    def encoded(self, rows: DataFrame, fold: Column | None = None) -> DataFrame:
        """Inputs as the mean target of their value; with ``fold``, without the rows of that fold.

        A missing or unknown value has the overall mean.  Each column's table
        is joined by its value, and broadcast if it is small, so that the rows
        are shuffled only for columns with many values.
        """
        sizes = {r["column"]: r["count"] for r in self.values.groupBy("column").count().collect()}
        for c in ENCODED:
            table = self.values.where(F.col("column") == c).select(F.col("value").alias(c), "rows", "total", "folds")
            table = F.broadcast(table) if sizes.get(c, 0) <= BROADCAST_VALUES else table
            out = F.try_element_at("folds", fold + 1) if fold is not None else F.lit(None).cast("struct<rows:bigint,total:double>")
            n = F.col("rows") - F.coalesce(out["rows"], F.lit(0))
            total = F.col("total") - F.coalesce(out["total"], F.lit(0.0))
            mean = F.coalesce((total + PRIOR_ROWS * self.mean) / (n + PRIOR_ROWS), F.lit(self.mean))
            rows = rows.join(table, c, "left").withColumn(f"{c}_mean", mean).drop("rows", "total", "folds")
        return VectorAssembler(inputCols=[f"{c}_mean" for c in ENCODED] + ["free"], outputCol="features").transform(rows)

    def score(self, listings: DataFrame) -> DataFrame:
        """``app_id`` and ``expected``, the predicted ln(1 + success), of every listing."""
        return self._predict(_prepared(listings)).select("app_id", F.col("prediction").alias("expected"))

    def _predict(self, prepared: DataFrame) -> DataFrame:
        return self.regression.transform(self.encoded(prepared))

    def save(self, folder: str) -> None:
        """Write the model to the new folder ``folder``."""
        self.values.write.parquet(join(folder, "values"))
        self.values.sparkSession.range(1).select(F.lit(self.mean).alias("mean")).write.parquet(join(folder, "mean"))
        self.regression.save(join(folder, "regression"))

    @staticmethod
    def load(spark: SparkSession, folder: str) -> LaunchModel:
        mean = spark.read.parquet(join(folder, "mean")).first().mean
        return LaunchModel(spark.read.parquet(join(folder, "values")), mean, LinearRegressionModel.load(join(folder, "regression")))


def _values(train: DataFrame) -> DataFrame:
    """Rows and target total of each value of each column, over all folds and in each of them."""
    columns = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in ENCODED])
    cells = train.select("fold", TARGET, F.inline(columns)).where(F.col("value").isNotNull())
    folds = [
        F.struct(F.count_if(F.col("fold") == i).alias("rows"), F.coalesce(F.sum(F.when(F.col("fold") == i, F.col(TARGET))), F.lit(0.0)).alias("total"))
        for i in range(FOLDS)
    ]
    return cells.groupBy("column", "value").agg(F.count("*").alias("rows"), F.sum(TARGET).alias("total"), F.array(*folds).alias("folds"))


def fit_launch_model(listings: DataFrame, success: str = "success_metric") -> tuple[LaunchModel | None, DataFrame]:
    """Fit on the train side; returns the model and one row with the errors on the test side.

    Rows count if their success is finite and not negative.  ``baseline_rmse``
    is the error of always answering the mean of the train side.  Without
    rows on either side the errors are null, and without train rows there is
    no model.
    """
    spark = listings.sparkSession
    usable = listings.where(is_finite(success) & (F.col(success) >= 0))
    data = _prepared(usable.withColumn(TARGET, F.log1p(success)), TARGET)
    data = materialize(data.withColumns({"side": split_side(), "fold": F.pmod(F.xxhash64("app_id"), F.lit(FOLDS)).cast("int")}))
    train, test = data.where("side = 'train'"), data.where("side = 'test'")
    sides = {r.side: (r.n, r.mean) for r in data.groupBy("side").agg(F.count("*").alias("n"), F.avg(TARGET).alias("mean")).collect()}
    n_train, mean = sides.get("train", (0, None))
    n_test = sides.get("test", (0, None))[0]
    model, errors = None, (None, None)
    if n_train:
        model = LaunchModel(materialize(_values(train)), mean)
        regression = LinearRegression(featuresCol="features", labelCol=TARGET, regParam=1e-3, elasticNetParam=0.0)
        model.regression = regression.fit(model.encoded(train, F.col("fold")).select("features", TARGET))
        if n_test:
            squared = [F.sqrt(F.avg((F.col(TARGET) - guess) ** 2)) for guess in (F.lit(mean), F.col("prediction"))]
            errors = tuple(model._predict(test).agg(*squared).first())
    report = [(n_train, n_test, *errors)]
    return model, spark.createDataFrame(report, "train_rows bigint, test_rows bigint, baseline_rmse double, model_rmse double")

