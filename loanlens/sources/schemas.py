"""Declared landing schemas of the lending and warehouse-log tables.

Raw tables are fully nullable and carry no keys; the schema is the only
promise a landing file has to keep, so it is stated once here and
enforced on every read.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("business_name", T.StringType()),
        T.StructField("abn", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("annual_revenue", T.DecimalType(15, 2)),
        T.StructField("employees", T.IntegerType()),
        T.StructField("years_in_business", T.IntegerType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

RAW_LOAN_APPLICATIONS = T.StructType(
    [
        T.StructField("application_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("application_date", T.DateType()),
        T.StructField("loan_amount", T.DecimalType(15, 2)),
        T.StructField("loan_product", T.StringType()),
        T.StructField("loan_term_months", T.IntegerType()),
        T.StructField("interest_rate", T.DecimalType(5, 2)),
        T.StructField("purpose", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("decision_date", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

RAW_RISK_ASSESSMENTS = T.StructType(
    [
        T.StructField("assessment_id", T.StringType()),
        T.StructField("application_id", T.StringType()),
        T.StructField("assessment_date", T.DateType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("risk_tier", T.StringType()),
        T.StructField("debt_service_ratio", T.DecimalType(5, 2)),
        T.StructField("collateral_value", T.DecimalType(15, 2)),
        T.StructField("assessor_id", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

RAW_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("loan_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("amount", T.DecimalType(15, 2)),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

QUERY_HISTORY = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("query_type", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("warehouse_name", T.StringType()),
        T.StructField("warehouse_size", T.StringType()),
        T.StructField("execution_status", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("total_elapsed_time", T.LongType()),
        T.StructField("compilation_time", T.LongType()),
        T.StructField("execution_time", T.LongType()),
        T.StructField("queued_overload_time", T.LongType()),
        T.StructField("bytes_scanned", T.LongType()),
        T.StructField("rows_produced", T.LongType()),
        T.StructField("partitions_scanned", T.LongType()),
        T.StructField("partitions_total", T.LongType()),
        T.StructField("bytes_spilled_to_local_storage", T.LongType()),
        T.StructField("bytes_spilled_to_remote_storage", T.LongType()),
    ]
)

METERING_HISTORY = T.StructType(
    [
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("warehouse_id", T.LongType()),
        T.StructField("warehouse_name", T.StringType()),
        T.StructField("credits_used", T.DecimalType(38, 9)),
        T.StructField("credits_used_compute", T.DecimalType(38, 9)),
        T.StructField("credits_used_cloud_services", T.DecimalType(38, 9)),
    ]
)

QUERY_INSIGHTS = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("insight_type_id", T.StringType()),
        T.StructField("insight_topic", T.StringType()),
        T.StructField("is_opportunity", T.BooleanType()),
        T.StructField("message", T.StringType()),
        T.StructField("suggestions", T.ArrayType(T.StringType())),
        T.StructField("total_elapsed_time", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("warehouse_name", T.StringType()),
    ]
)

ADVICE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("loan_product", T.StringType()),
        T.StructField("loan_amount", T.DecimalType(15, 2)),
        T.StructField("loan_term_months", T.IntegerType()),
        T.StructField("industry", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("credit_score", T.IntegerType()),
    ]
)

# Every source table the library reads, by its table name.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_loan_applications": RAW_LOAN_APPLICATIONS,
    "raw_risk_assessments": RAW_RISK_ASSESSMENTS,
    "raw_transactions": RAW_TRANSACTIONS,
    "query_history": QUERY_HISTORY,
    "metering_history": METERING_HISTORY,
    "query_insights": QUERY_INSIGHTS,
    "advice_requests": ADVICE_REQUESTS,
}

RAW_LENDING_TABLES = (
    "raw_customers",
    "raw_loan_applications",
    "raw_risk_assessments",
    "raw_transactions",
)
