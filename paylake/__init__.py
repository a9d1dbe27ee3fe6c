"""paylake: payments-lake analytics on Spark.

Batch and streaming jobs for a five-domain payments lake (transactions,
accounts, risk and compliance, counterparties, market data): message ingest,
fraud and settlement analytics, a cross-domain customer graph, governance
(masking, retention, access), data-quality rules and service-level metrics.

Every job is a plain function from DataFrames to a DataFrame; the ``plans``
package binds those functions to tables stored as Parquet files.
"""

__version__ = "0.1.0"
