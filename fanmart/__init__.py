"""fanmart: customer marts of a fan-token exchange, built as PySpark jobs.

The raw inputs are six tables (users, registrations, identity-verification
history, countries, the transaction ledger and CHZ-to-USD rates).  Every
transform is a function from DataFrames to DataFrames; `fanmart.jobs` holds
runnable jobs that read the raw tables from a folder.
"""

__version__ = "0.1.0"
