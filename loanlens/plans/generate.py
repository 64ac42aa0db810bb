"""Seeded raw lending tables of any size, for load tests.

Every value follows from the seed and the row's number, so the tables are the
same at any number of tasks. Shares are exact: of each hundred rows in a
sequence, every value gets its percentage, in an order shuffled anew for each hundred.
"""

from __future__ import annotations

from datetime import date
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.exprs import band
from loanlens.operators.ordering import global_index
from loanlens.sources.schemas import RAW_LENDING_TABLES, SOURCE_SCHEMAS

#: Percentages of the values of each column; each column adds up to 100.
SHARES = {
    "industry": {
        "Construction": 16,
        "Retail": 18,
        "Technology": 15,
        "Manufacturing": 14,
        "Agriculture": 12,
        "Healthcare": 10,
        "Hospitality": 8,
        "Professional Services": 7,
    },
    "state": {"NSW": 32, "VIC": 26, "QLD": 20, "WA": 10, "SA": 7, "TAS": 2, "ACT": 2, "NT": 1},
    "loan_product": {"Term Loan": 30, "Line of Credit": 20, "Equipment Finance": 20, "Commercial Property": 18, "Invoice Finance": 12},
    "application_status": {"Approved": 65, "Declined": 20, "Pending": 8, "Withdrawn": 7},
    "transaction_type": {"Repayment": 70, "Interest": 13, "Fee": 7, "Disbursement": 5, "Late Fee": 5},
    "transaction_status": {"Completed": 92, "Failed": 5, "Pending": 3},
}
#: Yearly revenue in thousands and credit scores of customers, by industry.
INDUSTRY_RANGES = {
    "Construction": ((800, 20_000), (535, 800)),
    "Retail": ((180, 5_000), (515, 805)),
    "Technology": ((500, 15_000), (600, 875)),
    "Manufacturing": ((1_000, 25_000), (560, 825)),
    "Agriculture": ((300, 10_000), (500, 825)),
    "Healthcare": ((400, 9_000), (635, 880)),
    "Hospitality": ((150, 4_000), (480, 735)),
    "Professional Services": ((200, 7_000), (630, 880)),
}
#: Loan amount in thousands, term in months and interest rate in hundredths of a percent, by product.
PRODUCT_RANGES = {
    "Term Loan": ((100, 2_000), (12, 60), (500, 900)),
    "Line of Credit": ((50, 1_000), (12, 36), (600, 1_100)),
    "Equipment Finance": ((50, 500), (24, 60), (550, 850)),
    "Commercial Property": ((500, 5_000), (60, 300), (450, 650)),
    "Invoice Finance": ((20, 300), (3, 12), (400, 800)),
}
PURPOSES = ["Business expansion", "Equipment purchase", "Premises fit-out", "Refinance existing debt"]
PURPOSES += ["Seasonal cash flow", "Stock purchase", "Vehicle fleet", "Working capital"]
PAYMENT_METHODS = ["BPAY", "Bank Transfer", "Card", "Direct Debit", "Manual Payment"]
TIERS = [(550, "Very High"), (650, "High"), (750, "Medium")]
MODELS = [(date(2022, 7, 1), "v1.0"), (date(2023, 6, 1), "v2.0")]
FIRST_DAY, LAST_DAY = date(2021, 1, 1), date(2024, 6, 30)
REPORTED = {
    "raw_customers": ["industry", "state"],
    "raw_loan_applications": ["loan_product", "status"],
    "raw_transactions": ["transaction_type", "status"],
}


class Draws:
    """Values drawn from a seed, the name of what is drawn, and the number of the row."""

    def __init__(self, seed: int, number: Column):
        self.seed, self.number = seed, number

    def uniform(self, name: str, low: Column | int, high: Column | int) -> Column:
        """A whole number from ``low`` to ``high``, both included."""
        low, high = (x if isinstance(x, Column) else F.lit(x) for x in (low, high))
        return low + F.pmod(F.xxhash64(F.lit(self.seed), F.lit(name), self.number), high - low + 1)

    def one_of(self, name: str, values: list[str]) -> Column:
        return F.get(F.array(*map(F.lit, values)), self.uniform(name, 0, len(values) - 1).cast("int"))

    def shared(self, name: str) -> Column:
        """One of the values of ``SHARES[name]``, in exact shares over each hundred rows."""
        steps = [k for k in range(100) if gcd(k, 100) == 1]  # times any of these, the numbers below 100 change places
        hundred = Draws(self.seed, F.floor(self.number / 100))
        step = F.get(F.array(*map(F.lit, steps)), hundred.uniform(f"{name} step", 0, len(steps) - 1).cast("int"))
        place = F.pmod(step * F.pmod(self.number, F.lit(100)) + hundred.uniform(f"{name} shift", 0, 99), F.lit(100))
        bounds, below = [], 0
        for value, percent in SHARES[name].items():
            below += percent
            bounds.append((below, value))
        return band(place, bounds[:-1], bounds[-1][1])

    def within(self, name: str, ranges: dict[str, tuple], at: int, key: str, scale: int = 1) -> Column:
        """A number from the range of the row's ``key`` column, in units of one ``scale``-th."""
        low, high = (
            F.element_at(F.create_map(*(F.lit(x) for k, v in ranges.items() for x in (k, v[at][end] * scale))), F.col(key)) for end in (0, 1)
        )
        return self.uniform(name, low, high)


def _as_declared(df: DataFrame, table: str) -> DataFrame:
    return df.select(*(F.col(f.name).cast(f.dataType) for f in SOURCE_SCHEMAS[table]))


def _moment(day: Column, draws: Draws) -> Column:
    """A time on ``day``."""
    return F.timestamp_seconds(F.unix_seconds(day.cast("timestamp")) + draws.uniform("time", 0, 86_399)).cast("timestamp_ntz")


def _customer_id(number: Column) -> Column:
    return F.format_string("CUST-%09d", number + 1)


def customers(spark: SparkSession, n: int, seed: int) -> DataFrame:
    draws = Draws(seed, F.col("id"))
    name = F.concat(
        draws.one_of("first", ["Fen", "Gil", "Mar", "Pel", "Ren", "Vex"]),
        draws.one_of("second", ["ash", "jar", "lun", "nor", "tiv"]),
        F.lit(" "),
        draws.one_of("trade", ["Builders", "Cafe", "Dental", "Engineering", "Farms", "Freight"]),
        F.lit(" "),
        draws.one_of("kind", ["& Co", "Group", "Partners", "Pty Ltd", "Services"]),
    )
    rows = spark.range(n).withColumns({"industry": draws.shared("industry"), "state": draws.shared("state"), "business_name": name})
    rows = rows.withColumns(
        {
            "customer_id": _customer_id(F.col("id")),
            "abn": F.format_string("%011d", draws.uniform("abn", 10**10, 10**11 - 1)),
            "annual_revenue": draws.within("revenue", INDUSTRY_RANGES, 0, "industry", 100_000).cast("decimal(20,0)") / 100,
            "years_in_business": draws.uniform("years", 1, 35),
        }
    )
    staff = F.greatest(F.lit(1), F.floor(F.col("annual_revenue") / draws.uniform("revenue a head", 100_000, 300_000)))
    registered = F.date_sub(F.lit(LAST_DAY), (F.col("years_in_business") * 365 + draws.uniform("day", 0, 300)).cast("int"))
    rows = rows.withColumns({"employees": staff, "registration_date": registered})
    return _as_declared(rows.withColumn("created_at", _moment(F.col("registration_date"), draws)), "raw_customers")


def applications(spark: SparkSession, n: int, n_customers: int, seed: int) -> DataFrame:
    """Applications of customers 1 to ``n_customers``; every fourth falls into July to September."""
    draws = Draws(seed, F.col("id"))
    winter = F.date_add(F.make_date(draws.uniform("year", 2021, 2023), F.lit(7), F.lit(1)), draws.uniform("winter day", 0, 91).cast("int"))
    anytime = F.date_add(F.lit(FIRST_DAY), draws.uniform("day", 0, (LAST_DAY - FIRST_DAY).days).cast("int"))
    rows = spark.range(n).withColumns(
        {
            "application_id": F.format_string("APP-%010d", F.col("id") + 1),
            "customer_id": _customer_id(draws.uniform("customer", 0, n_customers - 1)),
            "application_date": F.when(F.col("id") % 4 == 0, winter).otherwise(anytime),
            "loan_product": draws.shared("loan_product"),
            "status": draws.shared("application_status"),
            "purpose": draws.one_of("purpose", PURPOSES),
        }
    )
    decided = F.date_add("application_date", draws.uniform("days to decision", 1, 30).cast("int"))
    rows = rows.withColumns(
        {
            "loan_amount": draws.within("amount", PRODUCT_RANGES, 0, "loan_product", 100_000).cast("decimal(20,0)") / 100,
            "loan_term_months": draws.within("term", PRODUCT_RANGES, 1, "loan_product"),
            "interest_rate": draws.within("rate", PRODUCT_RANGES, 2, "loan_product").cast("decimal(20,0)") / 100,
            "decision_date": F.when(F.col("status") != "Pending", decided),
            "created_at": _moment(F.col("application_date"), draws),
        }
    )
    return _as_declared(rows, "raw_loan_applications")


def assessments(apps: DataFrame, raw_customers: DataFrame, seed: int) -> DataFrame:
    """One assessment for each application, scored by the customer's industry."""
    number = F.substring("application_id", 5, 20)
    rows = apps.join(raw_customers.select("customer_id", "industry"), "customer_id").withColumn("id", number.cast("long"))
    draws = Draws(seed, F.col("id"))
    rows = rows.withColumns(
        {
            "assessment_id": F.concat(F.lit("RISK-"), number),
            "assessment_date": F.date_add("application_date", draws.uniform("days to assessment", 0, 10).cast("int")),
            "credit_score": draws.within("score", INDUSTRY_RANGES, 1, "industry"),
            "debt_service_ratio": draws.uniform("ratio", 20, 500).cast("decimal(20,0)") / 100,
            "collateral_value": F.col("loan_amount") * draws.uniform("collateral", 0, 150) / 100,
            "assessor_id": F.format_string("ASR-%03d", draws.uniform("assessor", 1, 40)),
        }
    )
    made = {"risk_tier": band("credit_score", TIERS, "Low"), "model_version": band("assessment_date", MODELS, "v3.0")}
    return _as_declared(rows.withColumns(made | {"created_at": _moment(F.col("assessment_date"), draws)}), "raw_risk_assessments")


def transactions(apps: DataFrame, n: int, seed: int) -> DataFrame:
    """Transactions dealt in turn to all approved applications, dated from the decision on."""
    approved = apps.where("status = 'Approved'").withColumn("order", F.substring("application_id", 5, 20).cast("long"))
    approved = global_index(approved, "order", "turn").select(
        "turn", F.col("application_id").alias("loan_id"), "customer_id", "loan_amount", "loan_term_months", "decision_date"
    )
    draws = Draws(seed, F.col("id"))
    dealt = apps.sparkSession.range(n).withColumns(
        {
            "turn": F.pmod("id", apps.where("status = 'Approved'").agg(F.count("*")).scalar()) + 1,
            "transaction_id": F.format_string("TXN-%011d", F.col("id") + 1),
            "transaction_type": draws.shared("transaction_type"),
            "status": draws.shared("transaction_status"),
            "payment_method": draws.one_of("method", PAYMENT_METHODS),
        }
    )
    rows, kind = dealt.join(approved, "turn"), F.col("transaction_type")
    latest = F.greatest(F.datediff(F.lit(LAST_DAY), "decision_date"), F.lit(0))
    instalment = F.col("loan_amount") / F.col("loan_term_months")
    amount = (
        F.when(kind == "Disbursement", F.col("loan_amount"))
        .when(kind == "Repayment", instalment * draws.uniform("part", 80, 120) / 100)
        .when(kind == "Interest", F.col("loan_amount") * draws.uniform("interest", 30, 90) / 10_000)
        .when(kind == "Fee", draws.uniform("fee", 10, 500))
        .otherwise(draws.uniform("late fee", 50, 1_000))
    )
    day = F.least(F.date_add("decision_date", draws.uniform("day", F.lit(0), latest).cast("int")), F.lit(LAST_DAY))
    rows = rows.withColumns({"amount": F.round(amount, 2), "transaction_date": day})
    return _as_declared(rows.withColumn("created_at", _moment(F.col("transaction_date"), draws)), "raw_transactions")


def generate_raw_tables(spark: SparkSession, folder: str, n: int, seed: int) -> dict[str, DataFrame]:
    """Writes ``n`` customers, their applications, assessments and transactions as ``<table>.parquet`` in ``folder``.

    There are four applications and assessments and thirty transactions for
    each customer. ``n`` is a multiple of 100, so that all shares are whole
    numbers. ``folder`` can then be the source folder of any job.
    """
    if n % 100 or not 0 < n < 10**9:
        raise ValueError("the number of customers must be a multiple of 100 below a billion")

    def stored(table: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{table}.parquet")
        return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")

    made = stored("raw_customers", customers(spark, n, seed))
    apps = stored("raw_loan_applications", applications(spark, 4 * n, n, seed))
    rest = stored("raw_risk_assessments", assessments(apps, made, seed)), stored("raw_transactions", transactions(apps, 30 * n, seed))
    return dict(zip(RAW_LENDING_TABLES, (made, apps, *rest), strict=True))


def make_up(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per value of the columns with fixed shares."""
    counts = []
    for table, columns in REPORTED.items():
        cells = tables[table].groupBy(*columns).count()
        values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns)))
        counts.append(cells.select(F.lit(table).alias("table_name"), values.alias("v"), "count").select("table_name", "v.*", "count"))
    rows = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return rows.groupBy("table_name", "column_name", "value").agg(F.sum("count").alias("rows"))
