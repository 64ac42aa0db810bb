"""loanlens: lending-portfolio analytics on Spark.

Cleans raw customer, application, assessment and transaction tables into
silver and gold layers, and answers portfolio questions, risk playbooks,
model training and scoring, forecasting and warehouse-log analysis as
DataFrame jobs that scale with the cluster.
"""

__version__ = "0.1.0"
