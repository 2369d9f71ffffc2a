"""Quality checks, cleaning and result tables for payment transactions on Apache Spark.

Data moves through three layers: Raw (as delivered), Silver (cleaned and typed) and Gold
(business-level reporting tables).
"""
