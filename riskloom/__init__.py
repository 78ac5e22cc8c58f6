"""riskloom: credit-risk analytics for thin-file borrowers on Spark.

Operators take and return DataFrames; jobs in ``riskloom.plans`` read the raw tables from a
folder and run one named analysis end to end.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
