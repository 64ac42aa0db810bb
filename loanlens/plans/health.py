"""Portfolio health check: headline KPIs, trends, concentration and problem areas.

Verdict rules (``HealthRules``): Concern when delinquency is above 30% or
more than 10% of loans have health below 50; Watch when delinquency is at
least 15% or any concentration flag is set; otherwise Healthy. Thresholds
are compared by cross-multiplying counts, so no rounding can tip them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.exprs import ratio_pct

DEFAULT_AS_OF = date(2024, 6, 30)
HIGH_RISK_TIERS = ("High", "Very High")


@dataclass(frozen=True)
class HealthRules:
    segment_share_flag: int = 30
    customer_share_flag: int = 5
    concern_delinquency_above: int = 30
    concern_poor_health_share_above: int = 10
    watch_delinquency_at_least: int = 15
    poor_health_below: int = 50
    trend_tolerance: float = 0.01




def is_delinquent() -> Column:
    """A loan row is delinquent when it has at least one late payment."""
    return F.col("late_payment_count") > 0


def _month(as_of: date) -> Column:
    return F.trunc(F.lit(as_of), "month")


def health_kpis(loans: DataFrame, customers: DataFrame, summary: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One row: value, active customers, current vs trailing-12-month approval, delinquency, health."""
    current = _month(as_of)
    trailing_start = F.add_months(current, -12)
    month = F.col("application_month")
    in_current = month == current
    in_trailing = (month >= trailing_start) & (month < current)
    approvals = summary.agg(
        F.struct(
            F.sum(F.when(in_current, F.col("total_approvals"))).alias("cur_p"),
            F.sum(F.when(in_current, F.col("total_applications"))).alias("cur_a"),
            F.sum(F.when(in_trailing, F.col("total_approvals"))).alias("tr_p"),
            F.sum(F.when(in_trailing, F.col("total_applications"))).alias("tr_a"),
        )
    ).scalar()
    loan_kpis = loans.agg(
        F.sum("loan_amount").cast("decimal(25,2)").alias("total_portfolio_value"),
        F.count_if(is_delinquent()).alias("__late"),
        F.count(F.lit(1)).alias("__loans"),
        F.avg("payment_health_score").cast("double").alias("avg_payment_health"),
    )
    active = customers.agg(F.count_if(F.col("total_loans") > 0)).scalar()
    return loan_kpis.select(
        current.alias("as_of_month"),
        "total_portfolio_value",
        active.alias("active_customers"),
        ratio_pct(approvals["cur_p"], approvals["cur_a"]).alias("current_approval_rate"),
        ratio_pct(approvals["tr_p"], approvals["tr_a"]).alias("trailing_approval_rate"),
        ratio_pct("__late", "__loans").alias("delinquency_rate"),
        "avg_payment_health",
    )


def _direction(metric: str, tolerance: float) -> Column:
    """Slope of the metric's non-null values against month position, over their mean."""
    w = Window.partitionBy()
    y = F.col(metric).cast("double")
    slope = F.regr_slope(y, F.col("__pos").cast("double")).over(w)
    mean = F.avg(y).over(w)
    n = F.count(y).over(w)
    rel = F.try_divide(slope, mean)
    return (
        F.when(n < 2, F.lit(None).cast("string"))
        .when(rel > tolerance, "increasing")
        .when(rel < -tolerance, "decreasing")
        .otherwise("stable")
    )


def health_trends(
    summary: DataFrame, loans: DataFrame, as_of: date = DEFAULT_AS_OF, months: int = 12, rules: HealthRules = HealthRules()
) -> DataFrame:
    """Month-over-month change and direction of volume, approval rate and delinquency.

    The calendar is the ``months`` months ending with ``as_of``'s month,
    plus the month before them so the first month's change has a previous
    value; months without applications count 0 applications and NULL rates.
    Delinquency is by origination month. Windows here run over the
    calendar (a handful of rows), never over table rows.
    """
    spark = summary.sparkSession
    end = _month(as_of)
    calendar = spark.range(1).select(
        F.posexplode(F.sequence(F.add_months(end, -months), end, F.expr("interval 1 month"))).alias(
            "__pos", "month"
        )
    )
    monthly = summary.groupBy(F.col("application_month").alias("month")).agg(
        F.sum("total_applications").alias("__apps"), F.sum("total_approvals").alias("__appr")
    )
    delinquency = loans.groupBy(F.trunc("application_date", "month").alias("month")).agg(
        F.count_if(is_delinquent()).alias("__late"), F.count(F.lit(1)).alias("__loans")
    )
    joined = calendar.join(monthly, "month", "left").join(delinquency, "month", "left")
    apps = F.coalesce(F.col("__apps"), F.lit(0)).cast("bigint")
    approval = F.try_divide(F.col("__appr").cast("double") * 100.0, F.col("__apps").cast("double"))
    delinq = F.try_divide(F.col("__late").cast("double") * 100.0, F.col("__loans").cast("double"))
    base = joined.select(
        "__pos",
        "month",
        apps.alias("applications"),
        approval.alias("__approval"),
        delinq.alias("__delinq"),
        "__appr",
        "__apps",
        "__late",
        "__loans",
    )
    order = Window.orderBy("__pos")
    changes = base.select(
        "*",
        (F.col("applications") - F.lag("applications").over(order)).alias("applications_change"),
        (F.col("__approval") - F.lag("__approval").over(order)).alias("approval_rate_change"),
        (F.col("__delinq") - F.lag("__delinq").over(order)).alias("delinquency_rate_change"),
    ).where(F.col("__pos") > 0)
    tol = rules.trend_tolerance
    return changes.select(
        "month",
        "applications",
        ratio_pct("__appr", "__apps").alias("approval_rate"),
        ratio_pct("__late", "__loans").alias("delinquency_rate"),
        "applications_change",
        "approval_rate_change",
        "delinquency_rate_change",
        _direction("applications", tol).alias("volume_direction"),
        _direction("__approval", tol).alias("approval_direction"),
        _direction("__delinq", tol).alias("delinquency_direction"),
    ).orderBy("month")


def _ranked(grouped: DataFrame) -> DataFrame:
    """Rank within each dimension by exposure, ties by value, NULL value last."""
    w = Window.partitionBy("dimension").orderBy(F.col("exposure").desc_nulls_last(), F.col("value").asc_nulls_last())
    return grouped.withColumn("rank", F.row_number().over(w).cast("int"))


def concentration_risk(loans: DataFrame, customers: DataFrame, rules: HealthRules = HealthRules(), top_customers: int = 10) -> DataFrame:
    """Exposure shares by industry, state, product and largest customers, with flags.

    Segment dimensions have few values, so they are ranked with a window
    over their grouped rows. Customers are many, so only the top ones are
    taken, with a distributed top-k.
    """
    # Exposure is summed per (customer, product) before customers are joined,
    # so a customer with many loans reaches the join as a few rows.
    per_customer = loans.groupBy("customer_id", "loan_product").agg(F.sum("loan_amount").alias("loan_amount"))
    cust = customers.select(F.col("customer_id").alias("__cid"), "industry", "state")
    enriched = per_customer.join(cust, per_customer["customer_id"] == cust["__cid"], "left")
    total = loans.agg(F.sum("loan_amount")).scalar()
    pairs = F.array(
        F.struct(F.lit("industry").alias("dimension"), F.col("industry").alias("value"), F.col("loan_amount").alias("amt")),
        F.struct(F.lit("state").alias("dimension"), F.col("state").alias("value"), F.col("loan_amount").alias("amt")),
        F.struct(
            F.lit("loan_product").alias("dimension"), F.col("loan_product").alias("value"), F.col("loan_amount").alias("amt")
        ),
    )
    segments = _ranked(
        enriched.select(F.explode(pairs).alias("__p"))
        .select("__p.*")
        .groupBy("dimension", "value")
        .agg(F.sum("amt").cast("decimal(25,2)").alias("exposure"))
    )
    by_customer = (
        loans.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("value"))
        .agg(F.sum("loan_amount").cast("decimal(25,2)").alias("exposure"))
    )
    top = by_customer.orderBy(F.col("exposure").desc_nulls_last(), F.col("value").asc()).limit(top_customers)
    top_ranked = _ranked(top.select(F.lit("customer").alias("dimension"), "value", "exposure"))
    top3 = (
        segments.where((F.col("dimension") == "industry") & (F.col("rank") <= 3))
        .agg(F.sum("exposure").cast("decimal(25,2)").alias("exposure"))
        .select(
            F.lit("top3_industries").alias("dimension"),
            F.lit(None).cast("string").alias("value"),
            "exposure",
            F.lit(1).alias("rank"),
        )
    )
    rows = segments.unionByName(top_ranked).unionByName(top3)
    exposure = F.col("exposure")
    t = total
    share = F.round(F.try_divide(exposure * F.lit(100).cast("decimal(3,0)"), t), 2).cast("decimal(5,2)")

    def over(pct: int) -> Column:
        return (t > 0) & (exposure * 100 > t * pct)

    flagged = (
        F.when(F.col("dimension").isin("industry", "state", "loan_product"), over(rules.segment_share_flag))
        .when(F.col("dimension") == "customer", over(rules.customer_share_flag))
        .otherwise(F.lit(False))
    )
    return rows.select(
        "dimension",
        "value",
        "exposure",
        share.alias("share_pct"),
        F.col("rank").cast("int").alias("rank"),
        F.coalesce(flagged, F.lit(False)).alias("flagged"),
    )


def problem_areas(loans: DataFrame, customers: DataFrame, rules: HealthRules = HealthRules()) -> DataFrame:
    """Four findings: most delinquent industry, weakest product, poor-health loans, multi-high-risk customers."""

    def worst(df: DataFrame, key: str, finding: str) -> DataFrame:
        rates = (
            df.groupBy(key)
            .agg((F.count_if(is_delinquent()).cast("double") * 100.0 / F.count(F.lit(1))).alias("__rate"))
            .where(F.col(key).isNotNull())
        )
        return rates.agg(
            F.min_by(F.struct(F.col(key).alias("s"), F.col("__rate").alias("v")), F.struct(-F.col("__rate"), F.col(key))).alias("__w")
        ).select(F.lit(finding).alias("finding"), F.col("__w.s").alias("subject"), F.col("__w.v").alias("value"))

    per_customer = (
        loans.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("__n"), F.count_if(is_delinquent()).alias("__d"))
        .join(customers.select("customer_id", "industry"), "customer_id", "inner")
    )
    by_industry = (
        per_customer.groupBy("industry")
        .agg((F.sum("__d").cast("double") * 100.0 / F.sum("__n")).alias("__rate"))
        .where(F.col("industry").isNotNull())
        .agg(
            F.min_by(F.struct(F.col("industry").alias("s"), F.col("__rate").alias("v")), F.struct(-F.col("__rate"), F.col("industry"))).alias("__w")
        )
        .select(F.lit("most_delinquent_industry").alias("finding"), F.col("__w.s").alias("subject"), F.col("__w.v").alias("value"))
    )
    by_product = worst(loans, "loan_product", "weakest_product")
    poor = loans.agg(
        F.lit("loans_health_below_50").alias("finding"),
        F.lit(None).cast("string").alias("subject"),
        F.count_if(F.col("payment_health_score") < rules.poor_health_below).cast("double").alias("value"),
    )
    multi = (
        loans.where(F.col("customer_id").isNotNull() & F.col("risk_tier").isin(*HIGH_RISK_TIERS))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("__n"))
        .agg(
            F.lit("customers_multiple_high_risk_loans").alias("finding"),
            F.lit(None).cast("string").alias("subject"),
            F.count_if(F.col("__n") >= 2).cast("double").alias("value"),
        )
    )
    return by_industry.unionByName(by_product).unionByName(poor).unionByName(multi)


def portfolio_health_check(
    kpis: DataFrame, concentration: DataFrame, loans: DataFrame, rules: HealthRules = HealthRules()
) -> DataFrame:
    """One-row verdict, Healthy, Watch or Concern, with the figures behind it."""
    counts = loans.agg(
        F.count_if(is_delinquent()).alias("__late"),
        F.count_if(F.col("payment_health_score") < rules.poor_health_below).alias("__poor"),
        F.count(F.lit(1)).alias("__n"),
    )
    flags = concentration.agg(F.count_if("flagged")).scalar()
    row = counts.select(
        "__late",
        "__poor",
        "__n",
        flags.alias("concentration_flags"),
        kpis.select(F.struct("total_portfolio_value", "active_customers", "avg_payment_health")).scalar().alias("__k"),
    ).select("*", "__k.*")
    late, poor, n = F.col("__late"), F.col("__poor"), F.col("__n")
    concern = (late * 100 > n * rules.concern_delinquency_above) | (poor * 100 > n * rules.concern_poor_health_share_above)
    watch = (late * 100 >= n * rules.watch_delinquency_at_least) | (F.col("concentration_flags") > 0)
    status = F.when((n > 0) & concern, "Concern").when(((n > 0) & watch) | (F.col("concentration_flags") > 0), "Watch").otherwise(
        "Healthy"
    )
    return row.select(
        status.alias("status"),
        ratio_pct("__late", "__n").alias("delinquency_rate"),
        ratio_pct("__poor", "__n").alias("share_health_below_50"),
        "concentration_flags",
        "total_portfolio_value",
        "active_customers",
        "avg_payment_health",
    )
