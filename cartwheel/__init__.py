"""cartwheel: Spark-native bronze/silver/gold analytics for an online shop.

The package turns raw order change logs, click-stream events, CRM customer
exports and message-stream records into clean tables, business metrics and a
churn model, using only the public Apache Spark DataFrame, SQL, Structured
Streaming and MLlib APIs.

Layout:

- ``functions``  column expressions (parsing, masking, calendars, business rules)
- ``operators``  DataFrame -> DataFrame building blocks (rules, dedupe, SCD2, ...)
- ``sources``    readers, the table store and the job workspace
- ``streaming``  Structured Streaming ingestion and incremental jobs
- ``plans``      the table jobs: silver, gold, star schema, reports, refresh
- ``ml``         distributed churn-model preparation, training and evaluation
"""

__version__ = "0.1.0"
