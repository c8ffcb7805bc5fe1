"""tillfold: retail analytics on Spark.

Turns raw supermarket transactions into clean tables and business answers:
cleaning and validation operators, customer segmentation, basket rules,
revenue forecasts and file ingestion, each a DataFrame-in, DataFrame-out
function built on Spark SQL and MLlib.
"""
