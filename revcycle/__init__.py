"""revcycle: a Spark-native engine for a medical claims revenue cycle.

It turns tables of encounters and service lines into a typed star schema, prices and adjudicates claims,
derives acknowledgments and remittances, checks keys and totals, loads a warehouse, and reports on claim
volume, collections, denials, payment speed and aging. Every job is a DataFrame transformation of built-in
Spark expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
