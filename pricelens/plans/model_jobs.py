"""Model training jobs: the boosted-tree close model, the close and status networks and the
regularised multinomial logistic status model, plus scoring with a saved model.

Models are saved as ``PipelineModel`` folders under ``<output>/models/<name>-<id>``
(a new folder per run). Validation rows for early stopping are carved out of
the training rows, so the held-out test rows never steer training.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as E
from ..operators import sampling as S
from ..operators import training as TR
from ..operators.features import SEASONAL_CATEGORICAL, SEASONAL_NUMERIC, model_ready_v2
from ..operators.logistic import fit_logistic, logistic_coefficients
from ..operators.networks import WEIGHT, NetworkTrainer
from ..operators.pricing import RECOMMEND_GRID, grid_values, recommend_discount
from ..operators.scoring import CLOSE_MODEL, LinearScorer, score_close
from ..operators.tree_pricing import recommend_discount_of_trees
from ..operators.upsert import latest_versions
from ..session import cut_lineage, job_path
from ..sources.model_store import load_model, save_new_model
from ..sources.parquet_sink import write_table
from .inputs import cleaned_lines, deal_rows, seasonal_rows, table, v1_rows

log = logging.getLogger(__name__)

KEY = list(S.DEAL_KEY)
SEED = 42
VALIDATION_SEED = 43
BASE_NUMERIC = ("QUANTITYORDERED", "MSRP", "PRICEEACH", "DISCOUNT_PCT_CLIPPED", "MONTH_ID", "YEAR_ID")
RISK_NUMERIC = (*BASE_NUMERIC, "QTR_ID", "LOG_DEAL_SIZE", "PRICE_TO_MSRP_RATIO")
CATEGORY = "PRODUCTLINE"
LOGIT_C = 0.5


def _split(rows: DataFrame, label: str, test_share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    split = cut_lineage(S.stratified_split(rows, label, test_share, seed))
    return split.where(F.col("SPLIT") == "train").drop("SPLIT"), split.where(F.col("SPLIT") == "test").drop("SPLIT")


def _save(spark: SparkSession, model: PipelineModel, name: str) -> str:
    return save_new_model(spark, model, name)


def train_status_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 multinomial logistic status model (C = 0.5) on the seasonal design matrix."""
    rows = cut_lineage(seasonal_rows(spark, data_dir))
    model, names = fit_logistic(rows, SEASONAL_NUMERIC, SEASONAL_CATEGORICAL, "STATUS_CLASS", C=LOGIT_C)
    log.info("status logit saved at %s", _save(spark, model, "status_logit"))
    return spark.createDataFrame(logistic_coefficients(model, names), "CLASS int, FEATURE string, WEIGHT double")


def train_close_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree close model on the v1 table: saved, held-out set written, feature importances returned."""
    rows = v1_rows(spark, data_dir).select(*KEY, CATEGORY, *BASE_NUMERIC, "IS_CLOSED")
    train, test = _split(rows, "IS_CLOSED", 0.2, SEED)
    model, names = TR.fit_gbt(train, list(BASE_NUMERIC), CATEGORY, "IS_CLOSED")
    path = _save(spark, model, "close_gbt")
    write_table(test.select(*KEY, CATEGORY, *BASE_NUMERIC, "IS_CLOSED"), job_path(spark, "close_gbt_test_set", data_dir))
    acc = {}
    for name, part in (("train", train), ("test", test)):
        scored = TR.score_deals(model, part)
        acc[name] = scored.agg(F.avg((F.col("PREDICTION") == F.col("IS_CLOSED")).cast("double"))).first()[0]
    log.info("close gbt saved at %s; accuracy train %.4f test %.4f", path, acc["train"], acc["test"])
    return spark.createDataFrame(TR.importances(model, names), "FEATURE string, IMPORTANCE double")


def score_table(rows: DataFrame, model_path: str, out_path: str) -> DataFrame:
    """Score a table of deals with a saved close or status model and write it with the scores beside each row.

    Returns the written table: every row of ``rows``, with null scores where a feature is missing.
    """
    write_table(TR.score_deals(load_model(model_path), rows), out_path)
    return rows.sparkSession.read.parquet(out_path)


def score_with_saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every seasonal deal row with a saved status model.

    Without ``model_path``, the status logit is fitted on these rows and saved first.
    """
    rows = cut_lineage(seasonal_rows(spark, data_dir))
    if model_path is None:
        model, _ = fit_logistic(rows, SEASONAL_NUMERIC, SEASONAL_CATEGORICAL, "STATUS_CLASS", C=LOGIT_C)
        model_path = _save(spark, model, "status_logit")
    scored = score_table(rows, model_path, job_path(spark, "saved_model_scores", data_dir))
    return scored.select(*KEY, "STATUS_CLASS", *TR.STATUS_NAMES, "PREDICTION")


def evaluate_status_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good a status logit fitted on training rows is on each split.

    Preprocessing and model are fitted on 80% of the rows, saved as one unit, and
    score all rows. The scored rows and the reports on the test rows (confusion
    matrix, classification report, predicted classes, calibration, probability
    summary) are written beside the summary that is returned.
    """
    rows = cut_lineage(S.stratified_split(seasonal_rows(spark, data_dir), "STATUS_CLASS", 0.2, SEED))
    train = rows.where("SPLIT = 'train'")
    model, _ = fit_logistic(train, SEASONAL_NUMERIC, SEASONAL_CATEGORICAL, "STATUS_CLASS", C=LOGIT_C)
    path = _save(spark, model, "status_logit")
    place = job_path(spark, "status_logit_evaluation", data_dir)
    scored = score_table(rows, path, f"{place}/scored_rows").select(
        F.lit("status_logit").alias("MODEL"), "SPLIT", *KEY, F.col("STATUS_CLASS").alias("LABEL"),
        F.lit(None).cast("double").alias("P_CLOSED"), *TR.STATUS_NAMES)
    test = scored.where("SPLIT = 'test'")
    for name, report in (("confusion_matrix", E.confusion_matrix), ("classification_report", E.classification_report),
                         ("predicted_class_counts", E.predicted_class_counts),
                         ("calibration_curve", E.calibration_curve), ("probability_summary", E.probability_summary)):
        write_table(report(test), f"{place}/{name}")

    shares = {r["STATUS_CLASS"]: r["n"] for r in train.groupBy("STATUS_CLASS").agg(F.count("*").alias("n")).collect()}
    total = sum(shares.values())
    prior = F.create_map(*[F.lit(x) for c, n in shares.items() for x in (int(c), -math.log(n / total))])
    priors = scored.groupBy("SPLIT").agg(F.count("*").alias("ROWS"), F.avg(prior[F.col("LABEL")]).alias("PRIOR_LOG_LOSS"))
    f1 = E.classification_report(scored).where("ROW = 'macro avg'").select("SPLIT", F.col("F1").alias("MACRO_F1"))
    return priors.join(E.accuracy_by_split(scored).select("SPLIT", "ACCURACY"), "SPLIT").join(f1, "SPLIT") \
        .join(E.log_loss(scored).select("SPLIT", "LOG_LOSS"), "SPLIT") \
        .select("SPLIT", "ROWS", "ACCURACY", "MACRO_F1", "LOG_LOSS", "PRIOR_LOG_LOSS")


def _with_features(stages: list, rows: DataFrame, *columns: str) -> DataFrame:
    """Assembled features beside the given columns, stored: every round of a training judges these rows."""
    return cut_lineage(PipelineModel(stages=stages).transform(rows).select(*columns, TR.FEATURES))


def _network_alone(model: PipelineModel) -> PipelineModel:
    """The network without its preprocessing, for rows that have their features."""
    return PipelineModel(stages=model.stages[-1:])


def _close_metrics(model: PipelineModel, rows: DataFrame) -> dict:
    """Mean cross-entropy, accuracy (threshold 0.5) and 200-threshold ROC area per split."""
    scored = TR.score_deals(model, rows).select(
        F.lit("close_net").alias("MODEL"), "SPLIT", F.col("IS_CLOSED").cast("int").alias("LABEL"), "P_CLOSED")
    return {f"{split}_{name}": value for split, figures in E.close_summary(scored).items()
            for name, value in figures.items()}


def train_close_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close network (64 and 32 hidden units) with early stopping on validation ROC area; per-round history.

    The best round's model is saved and used to recommend discounts for every
    pricing request (written as a side table).
    """
    rows = deal_rows(spark, data_dir).select(*KEY, CATEGORY, *BASE_NUMERIC, "IS_CLOSED")
    train, test = _split(rows, "IS_CLOSED", 0.2, SEED)
    fit, val = _split(train, "IS_CLOSED", 0.2, VALIDATION_SEED)
    inputs = TR.NetworkInputs.fit(fit, BASE_NUMERIC, CATEGORY)
    stages = TR.design_stages(inputs.sql_columns())
    both = fit.withColumn("SPLIT", F.lit("train")).unionByName(val.withColumn("SPLIT", F.lit("val")))
    both = _with_features(stages, both, "SPLIT", "IS_CLOSED")
    trainer = NetworkTrainer()
    best = trainer.train(stages, fit.withColumn(TR.LABEL, F.col("IS_CLOSED")), 2, inputs.width(),
                         lambda m: _close_metrics(_network_alone(m), both), "val_auc")
    log.info("close network saved at %s (best round %d)", _save(spark, best.model, "close_net"), best.round)
    write_table(recommend_with_model(spark, data_dir, best.model), job_path(spark, "close_net_recommendations", data_dir))
    history = [(h.round, h.metrics["train_loss"], h.metrics["val_loss"], h.metrics["train_accuracy"],
                h.metrics["val_accuracy"], h.metrics["train_auc"], h.metrics["val_auc"]) for h in trainer.history]
    return spark.createDataFrame(history, "ROUND int, TRAIN_LOSS double, VAL_LOSS double, TRAIN_ACCURACY double, "
                                          "VAL_ACCURACY double, TRAIN_AUC double, VAL_AUC double")


def recommend_with_model(spark: SparkSession, data_dir: str, model: PipelineModel) -> DataFrame:
    """Best discount (0 to 40) per pricing request under a fitted close model.

    A fitted network is not linear in the discount, so each request is scored
    at every grid discount (41 rows per request, made right before scoring and
    aggregated straight after, never stored) and the best per request kept.
    """
    requests = (table(spark, data_dir, "deal_requests").dropDuplicates(["REQUEST_ID"])
                .dropna(subset=["QUANTITYORDERED", "MSRP", "PRICEEACH", "MONTH_ID", "YEAR_ID"]))
    grid = F.explode(F.array(*[F.lit(d) for d in grid_values(*RECOMMEND_GRID)])).alias("_d")
    swept = requests.select("*", grid).withColumn("DISCOUNT_PCT_CLIPPED", F.col("_d"))
    scored = TR.score_deals(model, swept)
    revenue = F.col("PRICEEACH") * F.col("QUANTITYORDERED") * (F.lit(1.0) - F.col("_d") / 100.0) * F.col("P_CLOSED")
    best = F.max(F.struct(revenue.alias("r"), (-F.col("_d")).alias("nd"), F.col("P_CLOSED").alias("p")))
    return scored.groupBy("REQUEST_ID").agg(best.alias("_b")).select(
        "REQUEST_ID", (-F.col("_b.nd")).alias("BEST_DISCOUNT"), F.col("_b.r").alias("BEST_EXPECTED_REVENUE"),
        F.col("_b.p").alias("P_CLOSED_AT_BEST"))


def _status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return deal_rows(spark, data_dir).where(F.col("STATUS_CLASS").isNotNull()).select(
        *KEY, CATEGORY, *RISK_NUMERIC, "STATUS_CLASS")


def _with_class_weights(rows: DataFrame, weights: dict) -> DataFrame:
    """Add the training label and the weight of each row's class."""
    weight = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col("STATUS_CLASS")]
    return rows.withColumns({TR.LABEL: F.col("STATUS_CLASS"), WEIGHT: weight})


def _balanced_weights(rows: DataFrame) -> dict:
    return {r["STATUS_CLASS"]: r["WEIGHT"] for r in S.class_weights(rows, "STATUS_CLASS").collect()}


def _status_accuracy(model: PipelineModel, part: DataFrame) -> float:
    scored = TR.score_deals(model, part)
    return scored.agg(F.avg((F.col("PREDICTION") == F.col("STATUS_CLASS")).cast("double"))).first()[0]


def train_status_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted three-class status network on the risk features; scored held-out deals.

    Each row's loss counts with the balanced weight of its class, so the probabilities
    are those of a market where every status is equally frequent.
    """
    rows = _status_rows(spark, data_dir)
    train, test = _split(rows, "STATUS_CLASS", 0.25, SEED)
    fit, val = _split(train, "STATUS_CLASS", 0.2, VALIDATION_SEED)
    inputs = TR.NetworkInputs.fit(fit, RISK_NUMERIC, CATEGORY)
    stages = TR.design_stages(inputs.sql_columns())
    judged = _with_features(stages, val, "STATUS_CLASS")
    best = NetworkTrainer().train(
        stages, _with_class_weights(fit, _balanced_weights(train)), 3, inputs.width(),
        lambda m: {"val_accuracy": _status_accuracy(_network_alone(m), judged)}, "val_accuracy")
    log.info("status network saved at %s (best round %d)", _save(spark, best.model, "status_net"), best.round)
    path = job_path(spark, "status_net_test_scores", data_dir)
    write_table(TR.score_deals(best.model, test).select(*KEY, "STATUS_CLASS", *TR.STATUS_NAMES, "PREDICTION"), path)
    return spark.read.parquet(path)


def _newest_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal rows that are the newest version of their order line."""
    # a version is kept as a whole, so only what deal rows need is cleaned and compared
    lines = cleaned_lines(spark, data_dir).select(*KEY, "ORDERDATE", "YEAR_ID", "MONTH_ID", "QTR_ID", CATEGORY,
                                                  "QUANTITYORDERED", "MSRP", "PRICEEACH", "STATUS")
    return model_ready_v2(latest_versions(lines), buckets=False)


def _close_test_losses(test: DataFrame, model: PipelineModel, deployed: LinearScorer) -> dict[str, float]:
    """Log loss of the new and the deployed close model on the same rows."""
    scores = [scored.select(F.lit("close_gbt").alias("MODEL"), F.lit(name).alias("SPLIT"),
                            F.col("IS_CLOSED").alias("LABEL"), "P_CLOSED")
              for name, scored in (("new", TR.score_deals(model, test)), ("deployed", score_close(test, deployed)))]
    return {name: figures["loss"] for name, figures in E.close_summary(scores[0].unionByName(scores[1])).items()}


def reprice_open_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the close model on settled deals and recommend a discount for every pending one.

    The new model prices the deals only if its log loss on the held-out settled deals is
    below that of the deployed model; without settled deals of both kinds the deployed
    one stays. The new model is saved; both losses, and the recommendations, are written.
    """
    columns = [*KEY, CATEGORY, *BASE_NUMERIC, "IS_CLOSED", "STATUS_CLASS"]
    deals = cut_lineage(_newest_deals(spark, data_dir).select(*columns))
    deployed = LinearScorer.from_table(table(spark, data_dir, "score_weights"), CLOSE_MODEL)
    train, test = _split(deals.where("STATUS_CLASS in (0, 2)"), "IS_CLOSED", 0.2, SEED)
    losses, path, model, names = {}, None, None, []
    if all(part.select("IS_CLOSED").distinct().count() == 2 for part in (train, test)):
        model, names = TR.fit_gbt(train, list(BASE_NUMERIC), CATEGORY, "IS_CLOSED")
        path = _save(spark, model, "close_gbt")
        losses = _close_test_losses(test, model, deployed)
    kept = "new" if losses and losses["new"] < losses["deployed"] else "deployed"
    place = job_path(spark, "repriced_open_deals", data_dir)
    write_table(spark.createDataFrame(
        [(name, losses.get(name), name == kept, path if name == "new" else None) for name in ("new", "deployed")],
        "MODEL string, TEST_LOG_LOSS double, KEPT boolean, PATH string"), f"{place}/models")
    log.info("test log loss %s; the %s model prices the open deals", losses, kept)

    pending = deals.where("STATUS_CLASS = 1")
    priced = recommend_discount_of_trees(pending, model, names, KEY) if kept == "new" \
        else recommend_discount(pending, deployed)
    write_table(priced.select(*KEY, F.lit(kept).alias("MODEL"), "BEST_DISCOUNT", "BEST_EXPECTED_REVENUE",
                              "P_CLOSED_AT_BEST"), f"{place}/recommendations")
    return spark.read.parquet(f"{place}/recommendations")


GRADIENT_LOG_ROUNDS = 50


def gradient_norm_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and global gradient norm of every step that trains the status network, over 50 rounds.

    The class-weighted network is trained without early stopping. One row per step:
    its round, its number in the round, the rows of its batch, their weighted mean loss
    before the step, and the norm of the gradient that moved the weights. Each row also
    carries its round's mean loss and its mean and largest gradient norm.
    """
    train, _ = _split(_status_rows(spark, data_dir), "STATUS_CLASS", 0.25, SEED)
    inputs = TR.NetworkInputs.fit(train, RISK_NUMERIC, CATEGORY)
    trainer = NetworkTrainer(max_rounds=GRADIENT_LOG_ROUNDS)
    trainer.train(TR.design_stages(inputs.sql_columns()), _with_class_weights(train, _balanced_weights(train)), 3,
                  inputs.width())
    logged = spark.createDataFrame([(s.round, s.step, s.rows, s.loss, s.gradient_norm) for s in trainer.steps],
                                   "ROUND int, STEP int, ROWS long, LOSS double, GRAD_NORM double")
    per_round = logged.groupBy("ROUND").agg(
        F.avg("LOSS").alias("ROUND_MEAN_LOSS"), F.avg("GRAD_NORM").alias("ROUND_MEAN_GRAD_NORM"),
        F.max("GRAD_NORM").alias("ROUND_MAX_GRAD_NORM"))
    return logged.join(F.broadcast(per_round), "ROUND")
