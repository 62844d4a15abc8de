"""Models on yearly fundamentals: which metrics help predict whether a
stock's next-year return beats that year's median, and how well a neural
network on principal components predicts it.

Examples are one row per (symbol, fiscal year): that year's vendor metrics
and a label from the annual return of the following calendar year. Splits
are by year, so no later year reaches training. Everything runs in Spark
ML (distributed fitting); only the fitted model's few coefficients and
the one-row summaries come back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.feature import PCA, Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions import finite
from stockwright.session import checkpoint_dir

# Vendor metrics used as model inputs.
FEATURES = ("bookValuePerShare", "priceToSalesRatio", "debtToEquity", "currentRatio", "roe", "roic",
            "capexToOperatingCashFlow", "capexToRevenue", "grahamNumber", "rdexpenseGrowth", "inventoryTurnover",
            "grahamNetNet", "fiveYShareholdersEquityGrowthPerShare", "fiveYOperatingCFGrowthPerShare",
            "fiveYDividendperShareGrowthPerShare")


def next_year_examples(metrics: DataFrame, returns: DataFrame,
                       features: Sequence[str] = FEATURES) -> DataFrame:
    """(symbol, year, features..., label): label is 1 when the symbol's
    return in year + 1 exceeds the median of all symbols' returns that year.

    ``metrics`` is one row per (symbol, calendarYear); ``returns`` is
    (symbol, year, rate_of_return). The median is exact; a year holds one
    return per symbol, so each group is bounded by the number of symbols.
    """
    r = returns.where(F.col("rate_of_return").isNotNull()).select("symbol", "year", "rate_of_return")
    med = r.groupBy("year").agg(F.percentile("rate_of_return", 0.5).alias("_median"))
    nxt = r.join(med, "year").select(
        "symbol", (F.col("year") - 1).alias("year"),
        (F.col("rate_of_return") > F.col("_median")).cast("int").alias("label"))
    m = metrics.select("symbol", F.col("calendarYear").cast("int").alias("year"),
                       *[F.col(c).cast("double").alias(c) for c in features])
    return m.join(nxt, ["symbol", "year"])


def split_year(examples: DataFrame) -> int:
    """Default split: the latest year with labels, minus one."""
    return int(examples.agg(F.max("year")).first()[0]) - 1


def feature_importance(examples: DataFrame, features: Sequence[str] = FEATURES, split: int | None = None,
                       trees: int = 50, depth: int = 5, seed: int = 42) -> DataFrame:
    """Random-forest importance of each feature, trained on years before
    ``split`` (NULL inputs take the training median). Importances are >= 0
    and sum to 1; rank 1 is the largest, ties by feature name."""
    spark: SparkSession = examples.sparkSession
    split = split_year(examples) if split is None else split
    train = examples.where(F.col("year") < split)
    cols = list(features)
    filled = [f"{c}__in" for c in cols]
    model = Pipeline(stages=[
        Imputer(inputCols=cols, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="features", handleInvalid="keep"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth,
                               seed=seed),
    ]).fit(train)
    imp = [float(x) for x in model.stages[-1].featureImportances.toArray()]
    total = sum(imp)
    imp = [x / total for x in imp] if total > 0 else [1.0 / len(cols)] * len(cols)
    order = sorted(range(len(cols)), key=lambda i: (-imp[i], cols[i]))
    rows = [(cols[i], imp[i], rank) for rank, i in enumerate(order, start=1)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def pca_classifier(examples: DataFrame, features: Sequence[str] = FEATURES, k: int = 5,
                   split: int | None = None, hidden: int = 8, seed: int = 42) -> DataFrame:
    """Standardise, project onto ``k`` principal components and train a
    multilayer perceptron on years before ``split``; report held-out
    accuracy on the split year and later, and the majority-label baseline.
    Rows with a NULL feature are dropped."""
    spark: SparkSession = examples.sparkSession
    cols = list(features)
    if k > len(cols):
        raise ValueError(f"{k} components need as many features; there are {len(cols)}")
    split = split_year(examples) if split is None else split
    data = examples.dropna(subset=cols)
    train, test = data.where(F.col("year") < split), data.where(F.col("year") >= split)
    counts = {r["_t"]: r["n"] for r in data.groupBy((F.col("year") < split).alias("_t"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    n_train, n_test = int(counts.get(True, 0)), int(counts.get(False, 0))
    accuracy = baseline = None
    if n_train and n_test:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
            PCA(k=k, inputCol="scaled", outputCol="features"),
            MultilayerPerceptronClassifier(labelCol="label", featuresCol="features", layers=[k, hidden, 2],
                                           maxIter=300, seed=seed),
        ]).fit(train)
        scored = model.transform(test)
        row = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                         F.avg("label").alias("pos")).first()
        accuracy = float(row["acc"])
        baseline = max(float(row["pos"]), 1.0 - float(row["pos"]))
    return spark.createDataFrame([(k, n_train, n_test, accuracy, baseline)],
                                 "k int, n_train bigint, n_test bigint, accuracy double, baseline double")


def outperformance_forecast(examples: DataFrame, metrics: DataFrame, year: int, features: Sequence[str] = FEATURES,
                            trees: int = 50, depth: int = 5, seed: int = 42) -> DataFrame:
    """The probability that each symbol's return in ``year`` beats that year's median, from its metrics of the fiscal
    year before, by a random forest trained on the returns of earlier years only.

    A missing metric goes to the low end of its range, where the trees can tell it from real values, so neither
    examples nor stocks are dropped. Without training examples the probabilities are NULL.
    """
    spark: SparkSession = examples.sparkSession
    missing = F.lit(-1e300)

    def filled(df: DataFrame, *more: Column) -> DataFrame:
        return df.select("symbol", *more, *[F.coalesce(finite(F.col(c).cast("double")), missing).alias(c) for c in features])

    current = filled(metrics.where(F.col("calendarYear") == year - 1))
    # The forest draws its samples by partition and row, so both are fixed before it reads them.
    two_labels = F.col("label").cast("double").alias("label", metadata={"ml_attr": {"type": "nominal", "vals": ["0", "1"]}})
    checkpoint_dir(spark)
    train = (filled(examples.where(F.col("year") + 1 < year), F.col("year"), two_labels)
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "symbol", "year")
             .sortWithinPartitions("symbol", "year", *features).checkpoint(eager=True))
    if train.isEmpty():
        scored = current.select("symbol", F.lit(None).cast("double").alias("probability"))
    else:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth, maxBins=128,
                                   featureSubsetStrategy="0.5", seed=seed),
        ]).fit(train)
        scored = model.transform(current).select("symbol", vector_to_array("probability")[1].alias("probability"))
    order = Window.orderBy(F.desc("probability"), "symbol")  # one short row per listed stock
    return scored.select("symbol", F.lit(year).alias("year"), "probability", F.row_number().over(order).alias("rank"))
