"""Predict the probability of a payment timeout from features available when an order is placed."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.times import DAY, HOUR, SHOP_UTC_OFFSET
from shoptide.operators.frames import drop_null_rows
from shoptide.plans.orders.analysis import (
    PAY_TIMEOUT_SECONDS,
    aggregate_order_times,
    is_paid_in_time,
)
from shoptide.plans.sales.analysis import filter_inserts
from shoptide.session import truncate_lineage
from shoptide.sinks.tables import Layout, Table
from shoptide.sources.feeds import ORDER, TRADE
from shoptide.sources.readers import Source, read_records

RISKS = Layout(
    "risks", "order_id bigint, amount double, risk double", key=("order_id",)
)

_NIGHT_END_SECONDS = 6 * HOUR
# Amounts are clipped to these quantiles because the outliers are refunds or data entry errors.
_AMOUNT_CLIP_QUANTILES = (0.005, 0.995)


def build_labelled_orders(
    events: DataFrame, trades: DataFrame, limit: int = PAY_TIMEOUT_SECONDS
) -> DataFrame:
    """Return ``create_ts``, ``amount`` and the ``timed_out`` label for orders with both a create event and a trade."""
    amounts = (
        filter_inserts(trades)
        .groupBy("order_id")
        .agg(F.sum("total_price").cast("double").alias("amount"))
    )
    orders = drop_null_rows(aggregate_order_times(events), "create_ts").join(
        amounts, "order_id"
    )
    return orders.select(
        "order_id", "create_ts", "amount", (~is_paid_in_time(limit)).alias("timed_out")
    )


def train_risk_model(orders: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the log of the clipped amount and on whether the order was placed at night."""
    lower_bound, upper_bound = orders.agg(
        F.percentile_approx("amount", _AMOUNT_CLIP_QUANTILES)
    ).first()[0] or (0.0, 0.0)
    feature_transformer = SQLTransformer(statement=f"""
            SELECT *,
                   log1p(least(greatest(amount, {max(lower_bound, 0.0)}), {max(upper_bound, 0.0)})) AS log_amount,
                   int(pmod(create_ts + {SHOP_UTC_OFFSET}, {DAY}) < {_NIGHT_END_SECONDS}) AS at_night
            FROM __THIS__
        """)
    assembler = VectorAssembler(
        inputCols=["log_amount", "at_night"], outputCol="features"
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        predictionCol="risk",
        regParam=1e-4,
        tol=1e-3,
    )
    # Add one low-weight synthetic row per class so the fit is defined even for empty or single-class training data.
    prior = orders.sparkSession.range(2, numPartitions=1).selectExpr(
        "0L AS create_ts",
        f"double({upper_bound}) AS amount",
        "double(id) AS label",
        "0.01D AS weight",
    )
    training_data = orders.selectExpr(
        "create_ts", "amount", "double(timed_out) AS label", "1D AS weight"
    )
    return Pipeline(stages=[feature_transformer, assembler, regression]).fit(
        training_data.unionByName(prior)
    )


def score(model: PipelineModel | str, orders: DataFrame) -> DataFrame:
    """Add a ``risk`` column to orders with ``create_ts`` and ``amount``. ``model`` may be the path of a saved model."""
    model = PipelineModel.load(model) if isinstance(model, str) else model
    return model.transform(orders).select(*orders.columns, "risk")


def timeout_risk_job(
    spark: SparkSession,
    orders: Source | str,
    trades: Source | str,
    model: str,
    *,
    recent: int = 12 * HOUR,
    limit: int = PAY_TIMEOUT_SECONDS,
) -> DataFrame:
    """Train a timeout model on older orders, save it to the new path ``model``, and score the recent orders.

    Orders created less than ``recent`` seconds before the latest order are held out from training. They are
    returned with both the predicted ``risk`` and the actual outcome so the model can be evaluated.
    """
    labelled_orders = truncate_lineage(
        build_labelled_orders(*_read_orders_and_trades(spark, orders, trades), limit)
    )
    is_recent = (
        F.col("create_ts")
        > (labelled_orders.agg(F.max("create_ts")).first()[0] or 0) - recent
    )
    fitted_model = train_risk_model(labelled_orders.filter(~is_recent))
    fitted_model.save(model)
    return score(fitted_model, labelled_orders.filter(is_recent)).drop("create_ts")


def score_orders_job(
    spark: SparkSession,
    orders: Source | str,
    trades: Source | str,
    model: str,
    output: str,
) -> DataFrame:
    """Score new orders with a model saved by ``timeout-risk``, and upsert them into ``risks``."""
    risks_table = Table(spark, output, RISKS)
    risks_table.upsert(
        score(
            model,
            build_labelled_orders(*_read_orders_and_trades(spark, orders, trades)),
        ),
        risks_table.next_batch(),
    )
    return risks_table.read()


def _read_orders_and_trades(
    spark: SparkSession, orders: Source | str, trades: Source | str
) -> tuple[DataFrame, DataFrame]:
    return read_records(spark, ORDER, orders), read_records(
        spark, TRADE, trades, "lines"
    )
