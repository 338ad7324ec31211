"""martlens: retail business intelligence on Spark.

Plain DataFrame-to-DataFrame functions over a star schema of store and online
sales: sales reports, table maintenance on versioned tables, and product demand
forecasting with Spark SQL and Spark ML.
"""

__version__ = "0.1.0"
