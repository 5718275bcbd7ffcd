"""riskloom: company risk assessment from financial statements, built on Spark DataFrames.

The package turns a panel of company reporting periods into validated, profiled
and scored tables: financial ratios, revenue trends, earnings-manipulation
indices, an isolation-forest anomaly signal, an explainable 0-100 rule score and
the reconciled verdict for every company of every dataset, in one job.

Layout:
  sources/    reading statement tables and analyst CSV uploads; JSON/text/parquet sinks
  functions/  column expressions (sanitising, safe division, rules, text, quantiles)
  operators/  DataFrame -> DataFrame building blocks (features, rules, forest, ...)
  plans/      jobs that read the tables of a folder and compose the operators
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
