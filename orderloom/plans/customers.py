"""Customer behaviour analyses. Orders are pre-aggregated to one row per customer, or per customer and day or month."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import exact_percent, exact_ratio
from orderloom.functions.orders import is_completed
from orderloom.operators.joins import join_null_safe
from orderloom.operators.quantiles import MEDIAN, exact_quantiles
from orderloom.operators.ranking import with_running_totals
from orderloom.operators.timelines import fill_gaps
from orderloom.plans.reports import (
    net_revenue,
    order_month,
    sum_columns,
    with_month_label,
)
from orderloom.sources.scratch import keep

SCORES = 5
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def _monthly_customer_revenue(facts: DataFrame) -> DataFrame:
    return (
        facts.filter(is_completed())
        .groupBy("customer_id", order_month())
        .agg(*sum_columns("revenue"))
    )


def monthly_cohorts(facts: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    last_month = (
        facts.filter(is_completed()).select(order_month()).agg(F.max("month")).scalar()
    )
    activity = (
        _monthly_customer_revenue(facts)
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_customers"), *sum_columns("revenue"))
    )
    cohorts = fill_gaps(activity, ["cohort_month"], "month", last=last_month).select(
        "cohort_month",
        (F.col("month") - F.col("cohort_month")).alias("months_since"),
        F.first("active_customers")
        .over(Window.partitionBy("cohort_month").orderBy("month"))
        .alias("cohort_size"),
        "active_customers",
        "revenue",
    )
    retention = exact_percent(F.col("active_customers"), F.col("cohort_size"))
    return with_month_label(cohorts, "cohort_month").withColumn(
        "retention_pct", retention
    )


def monthly_customer_movement(facts: DataFrame) -> DataFrame:
    """Count each month's new, retained and reactivated buyers, and the previous month's buyers who lapsed."""
    gap_months = F.col("month") - F.lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    monthly = (
        _monthly_customer_revenue(facts)
        .withColumn("away", gap_months)
        .groupBy("month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(F.col("away").isNull()).alias("new_customers"),
            F.count_if(F.col("away") == 1).alias("retained_customers"),
            F.count_if(F.col("away") > 1).alias("reactivated_customers"),
        )
    )
    # The unpartitioned window is safe because there is only one row per month.
    lapsed = F.lag("active_customers", default=0).over(Window.orderBy("month")) - F.col(
        "retained_customers"
    )
    return with_month_label(
        fill_gaps(monthly, [], "month").withColumn("lapsed_customers", lapsed)
    )


def purchase_gaps(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute repeat buyer counts and the mean and median days between purchases per segment."""
    window = Window.partitionBy("customer_id").orderBy("order_date")
    purchase_days = (
        facts.filter(is_completed()).select("customer_id", "order_date").distinct()
    )
    visits = purchase_days.withColumns(
        {
            "visit": F.row_number().over(window),
            "gap": F.datediff("order_date", F.lag("order_date").over(window)),
        }
    )
    # Only a buyer's first purchase has a null gap, so the number of null gaps equals the number of buyers.
    histogram = keep(
        visits.join(customers, "customer_id")
        .groupBy("segment", "gap")
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("visit") == 2).alias("second_visits"),
        )
    )
    gap_count = F.sum(F.when(F.col("gap").isNotNull(), F.col("count")).otherwise(0))
    totals = histogram.groupBy("segment").agg(
        (F.sum("count") - gap_count).alias("customers"),
        F.sum("second_visits").alias("repeat_customers"),
        gap_count.alias("gaps"),
        exact_ratio(F.sum(F.col("gap") * F.col("count")), gap_count).alias(
            "mean_gap_days"
        ),
    )
    medians = exact_quantiles(
        histogram.dropna(subset="gap"), ["segment"], "gap", {"median_gap_days": MEDIAN}
    )
    return join_null_safe(totals, medians, ["segment"], "left")


def rfm_metrics(facts: DataFrame) -> DataFrame:
    """Compute each buyer's ``recency_days``, ``frequency`` and ``monetary`` value from completed orders.

    Recency is relative to the latest order date in ``facts``, regardless of status.
    """
    max_date = facts.agg(F.max("order_date")).scalar()
    completed = facts.filter(is_completed())
    rfm = completed.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count("*").alias("frequency"),
        F.sum("revenue").alias("monetary"),
    )
    return rfm.select(
        "customer_id",
        F.datediff(max_date, "last_order").alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_scores(facts: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 on each RFM metric by the share of buyers who rank strictly lower.

    A score is one plus the number of quintile boundaries that the buyer exceeds. Comparing against twelve exact
    boundaries avoids three global rankings of all customers.
    """
    rfm = keep(rfm_metrics(facts))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    values = rfm.select(
        *[metric.alias(name) for name, metric in metrics.items()]
    ).unpivot([], None, "score", "merit")
    probabilities = {
        f"fifth_{step}": Fraction(step, SCORES) for step in range(1, SCORES)
    }
    quintiles = exact_quantiles(
        values.groupBy("score", "merit").count(), ["score"], "merit", probabilities
    ).collect()
    bounds = {row["score"]: [row[name] for name in probabilities] for row in quintiles}

    def score_metric(name: str) -> Column:
        return sum(
            ((metrics[name] > bound).cast("int") for bound in bounds.get(name, [])),
            F.lit(1),
        )

    return rfm.withColumns({name: score_metric(name) for name in metrics})


def revenue_concentration(facts: DataFrame) -> DataFrame:
    """Rank customers with positive net revenue, adding their cumulative revenue share and ABC class."""
    customer_revenue = keep(
        facts.groupBy("customer_id").agg(net_revenue()).filter(F.col("net_revenue") > 0)
    )
    order = [F.desc("net_revenue"), "customer_id"]
    ranked = with_running_totals(
        customer_revenue, order, revenue_rank=F.lit(1), earned=F.col("net_revenue")
    )
    cumulative = F.col("earned")
    total = F.col("earned_total")
    prior = (cumulative - F.col("net_revenue")) * 100
    abc_class = (
        F.when(prior < total * CLASS_A_PERCENT, "A")
        .when(prior < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "customer_id",
        "net_revenue",
        "revenue_rank",
        (cumulative.cast("double") / total.cast("double")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
