"""storefold: a Spark-native retail analytics library.

Raw point-of-sale change logs, stock movements, accounting ledgers,
marketplace settlement reports and CRM records go in; a current-state
model, a star schema and the business marts built on it come out.
Every operator is a function of DataFrames and parameters, so Catalyst
plans the whole job and the work scales with the cluster.
"""

__version__ = "0.1.0"
