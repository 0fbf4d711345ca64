"""ledgerflow: bank-transaction loading and cleaning on Spark.

Batch jobs turn decoded statement-workbook cells into a raw transactions
table and then into a clean relational table; stream jobs decode JSON
messages from a transaction topic and a test-event topic into append-only
tables. Keyed tables take "latest write wins" upserts. Every transform is a
DataFrame -> DataFrame or Column -> Column function, so the same code serves
batch frames and Structured Streaming frames.
"""

__version__ = "0.1.0"
