"""Batch and streaming analytics for an e-commerce app on Spark DataFrames.

App logs and the shop database's change log go in; daily active devices,
orders, coupon-abuse alerts, wide sale rows and dashboard reports come out.
Every job is a DataFrame plan, so Catalyst does the pruning, pushdown and
join selection and the same operator code serves batch and stream runs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
