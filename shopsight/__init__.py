"""shopsight: sales and customer analytics on Spark.

Loads raw customer, product, order, campaign, web-session and support-ticket
sheets into a star-schema warehouse, checks it against declarative quality
rules, builds per-customer features, trains and applies a churn
model, and produces revenue, marketing, support and risk reports, customer
briefings and an analyst chat log. Every step is a DataFrame transformation
that Catalyst plans and the cluster executes.
"""

__version__ = "0.1.0"
