"""Marketplace analytics on Spark.

Turns raw marketplace exports (orders, their item rows and reviews, customers,
sellers, products, category names and zip-code points) into feature tables per
order, product, seller and review, plus economics, roll-ups, audits, reports,
regressions and density curves. Every job is a lazy Spark DataFrame plan.
"""

__all__ = ["session"]
