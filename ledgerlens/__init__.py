"""Validation and warehousing of bank income and expense ledgers on Spark.

Uploaded ledger sheets are checked row by row, whole batches are admitted or
blocked, admitted rows are kept in a versioned (type-2) fact table, and
period-over-period and rule-catalog checks run over that history.  Every job is
a DataFrame or Spark SQL plan; Python only decodes and encodes spreadsheet
files inside executor tasks.
"""

__version__ = "0.1.0"
