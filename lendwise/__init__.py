"""lendwise: lending-portfolio analytics on Apache Spark.

From raw extracts of a lender's borrowers, branches, loan applications, repayments and
loan status updates, lendwise validates and cleans the data, derives credit-risk features,
reports on approvals, defaults, delinquency and collections, trains approval and default
classifiers with Spark MLlib, and builds a reporting star with sliceable KPIs. Every job is
a composition of DataFrame operations, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
