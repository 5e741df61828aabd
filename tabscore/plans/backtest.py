"""How well models would have done: weekly retraining over the whole history, and cross-validation on one day."""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean, pstdev

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.hashing import seeded_md5
from tabscore.operators.backtest import fit_sums, scaled, split_cutoffs
from tabscore.operators.dedup import latest_per_key
from tabscore.operators.forest import fit_scale
from tabscore.operators.preparation import prepare_training_set, unscaled_features
from tabscore.operators.scoring import LinearModel
from tabscore.operators.selection import number_rows
from tabscore.operators.training import FOREST_CONFIGS, ForestConfig, boosted_trees, fit_predict, random_forest
from tabscore.plans.defaults import DEFAULT_SEED, busiest_days
from tabscore.schemas import LABEL, MODEL_FEATURES
from tabscore.session import written_table
from tabscore.sources.tables import read_table


def walk_forward_backtest(spark: SparkSession, tables_dir: str, every_days: int = 7) -> DataFrame:
    """Each delivery day scored by the least-squares model of the latest training day before it, with its errors.

    Training days are the first delivery day and every ``every_days`` days after it; those without a labelled
    training row are passed over.  All fits come from one pass that sums up products of features per training
    day, and all days are scored in one more, so the number of passes doesn't grow with the history.
    """
    customers = read_table(spark, tables_dir, "customer_days")
    rows = written_table(spark, unscaled_features(latest_per_key(customers, ["customer_id", "snapshot_date"], "timestamp"),
                                                  keep=("customer_id", "snapshot_date", LABEL)), "backtest")
    days = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect())
    schema = "snapshot_date date, trained_on date, n long, mean_predicted double, mean_actual double, rmse double, r2 double"
    if not days:
        return spark.createDataFrame([], schema)
    training = rows.where(F.datediff("snapshot_date", F.lit(days[0])) % every_days == 0)
    x = [F.col(f).cast("double") for f in MODEL_FEATURES]
    deviation = [F.stddev_pop(c) for c in x]
    stats = written_table(spark, training.groupBy("snapshot_date").agg(
        F.array(*map(F.avg, x)).alias("means"), F.array(*[F.when(d > 0, d).otherwise(1.0) for d in deviation]).alias("scales")), "backtest")
    at = {f: i for i, f in enumerate(MODEL_FEATURES)}
    features = [scaled(f, F.col("means")[i], F.col("scales")[i]).alias(f) for f, i in at.items()]
    train = (training.join(stats, "snapshot_date").join(split_cutoffs(training, "snapshot_date", "customer_id", DEFAULT_SEED), "snapshot_date")
             .where(seeded_md5(DEFAULT_SEED, "customer_id") > F.col("cutoff")).select("snapshot_date", LABEL, *features))
    models = {day: sums.solve() for day, sums in fit_sums(train, "snapshot_date", MODEL_FEATURES, LABEL).items()}
    latest = [(day, max((t for t in models if t < day), default=None)) for day in days]
    plan = [(day, t, models[t][0], models[t][1].tolist()) for day, t in latest if t is not None]
    if not plan:
        return spark.createDataFrame([], schema)
    fitted = (spark.createDataFrame(plan, "day date, trained_on date, intercept double, weights array<double>")
              .join(stats.withColumnRenamed("snapshot_date", "trained_on"), "trained_on"))

    score = F.col("intercept")
    for f, i in at.items():
        score = score + F.col("weights")[i] * scaled(f, F.col("means")[i], F.col("scales")[i]).cast("double")
    scored = (rows.where(F.col(LABEL).isNotNull()).join(fitted, F.col("snapshot_date") == F.col("day"))
              .select("snapshot_date", "trained_on", F.col(LABEL).alias("actual"), score.alias("predicted")))
    error = F.col("actual") - F.col("predicted")
    means = scored.groupBy("snapshot_date", "trained_on").agg(
        F.count("*").alias("n"), F.avg("predicted").alias("mean_predicted"), F.avg("actual").alias("mean_actual"),
        F.avg(error * error).alias("mse"), F.var_pop("actual").alias("variance"))
    r2 = F.when(F.col("variance") > 0, 1 - F.col("mse") / F.col("variance")).otherwise(F.when(F.col("mse") == 0, 1.0).otherwise(0.0))
    return means.select("snapshot_date", "trained_on", "n", "mean_predicted", "mean_actual", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def cross_validate_models(spark: SparkSession, tables_dir: str, day: dt.date | None = None, folds: int = 5,
                          forest_configs: tuple[ForestConfig, ...] = FOREST_CONFIGS, boosting_rounds: int = 100,
                          parallelism: int = 10) -> DataFrame:
    """Mean and deviation of the test error of each candidate model over ``folds`` folds of one training day.

    Rows are dealt to folds by their place in the order of a seeded hash.  The least-squares fits come from one
    pass, each fold's sums taken away from the total.  Tree fits share one stored dataset and a fold's bins, and run ``parallelism`` at a
    time, so that their many short jobs fill the cluster.
    """
    customers = read_table(spark, tables_dir, "customer_days")
    table = prepare_training_set(customers, day or busiest_days(customers)[0]).table.where(F.col(LABEL).isNotNull())
    numbered = number_rows(table.withColumn("hash", seeded_md5(DEFAULT_SEED, "customer_id")), [F.col("hash")], "place")
    data = written_table(spark, numbered.select("customer_id", *MODEL_FEATURES, LABEL, (F.col("place") % folds).cast("int").alias("fold")), "cross-validation")
    sums = fit_sums(data, "fold", MODEL_FEATURES, LABEL)
    if len(sums) < folds:
        raise ValueError(f"cross-validation needs at least {folds} labelled customers")

    def rmse(scored: DataFrame, prediction) -> float:
        return math.sqrt(scored.agg(F.avg((F.col(LABEL) - prediction) ** 2)).first()[0])

    total = sum(list(sums.values())[1:], next(iter(sums.values())))

    def linear(fold: int) -> float:
        intercept, weights = (total - sums[fold]).solve()
        return rmse(data.where(F.col("fold") == fold), LinearModel(intercept, tuple(weights.tolist())).score())

    def forest(config: ForestConfig):
        def fit(fold: int) -> float:
            test = F.col("fold") == fold
            return rmse(fit_predict(random_forest(config, DEFAULT_SEED), data.where(~test), data.where(test), MODEL_FEATURES, LABEL, "customer_id", scales[fold])[1], F.col("prediction"))
        return fit

    def boosting(fold: int) -> float:
        test = F.col("fold") == fold
        model = boosted_trees(data.where(~test), MODEL_FEATURES, LABEL, key="customer_id", n_trees=boosting_rounds, scale=scales[fold])
        return rmse(model.transform(data.where(test)), F.col("prediction"))

    kinds = [("linear_regression", linear), *[("random_forest", forest(c)) for c in forest_configs], ("gradient_boosting", boosting)]
    with ThreadPoolExecutor(parallelism) as pool:
        scales = list(pool.map(inheritable_thread_target(spark)(lambda fold: fit_scale(data.where(F.col("fold") != fold), MODEL_FEATURES, LABEL)), range(folds)))
        # the slowest first
        waiting = {(i, fold): pool.submit(inheritable_thread_target(spark)(fit), fold) for i, (_, fit) in reversed(list(enumerate(kinds))) for fold in range(folds)}
        errors = [[waiting[i, fold].result() for fold in range(folds)] for i in range(len(kinds))]
    best = min(range(len(kinds)), key=lambda i: fmean(errors[i]))
    rows = [(i + 1, kind, fmean(e), pstdev(e), i == best) for i, ((kind, _), e) in enumerate(zip(kinds, errors, strict=True))]
    return spark.createDataFrame(rows, "config int, model_type string, mean_rmse double, std_rmse double, selected boolean")
