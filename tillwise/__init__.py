"""tillwise: retail warehousing and data mining as Spark DataFrame jobs.

The package turns raw invoice lines into a star schema and answers roll-up,
drill-down, slice and top-k reports over it; profiles, scales, clusters and
classifies labelled measurement tables; and mines frequent itemsets and
association rules from baskets. Every operator takes and returns Spark
DataFrames so that Catalyst plans the work and the data stays on executors.

Layout:

- ``sources``: reading raw tables, CSV extracts, the stored warehouse, staging
  tables and rule exports.
- ``functions``: column expressions shared by operators (time parsing,
  NaN handling, rule measures).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: whole jobs that read tables from a folder and chain operators.
- ``streaming``: Structured Streaming jobs over arriving invoice lines.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
