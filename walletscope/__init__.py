"""walletscope: payment-behaviour analytics on Spark.

Curates monthly extracts of social-security contributions, bank transfers and
online payments, builds person-by-month panels and person features, and runs
segmentation, income estimation, savings scoring and purchase-propensity jobs,
all as DataFrame transformations and MLlib pipelines.
"""

__all__ = ["session"]
