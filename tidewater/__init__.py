"""tidewater: an e-commerce real-time warehouse built from Spark DataFrame jobs.

Raw app logs and database change records come in; clean detail streams,
dimension tables, summaries and dashboard reports come out.  Every job is a
function from DataFrames to a DataFrame, so the same code runs in batch over
stored tables and, where it says so, inside Structured Streaming queries.

Sub-packages:

* ``functions``  column expressions: JSON field access, time, text, names.
* ``sources``    reading tables and streams, writing topics, tables and files.
* ``operators``  the data work: log cleaning, visitors, metrics, change routing,
                 dimension upserts, orders, summaries and reports.
* ``plans``      whole jobs wired from tables to results, one per report.
* ``streaming``  the continuous forms of the stateful jobs.
"""

__version__ = "0.1.0"
