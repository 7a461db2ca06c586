"""rivulet: incremental ingestion and change application on Spark.

Raw records landed from paged API reads and export files become typed,
up-to-date tables: JSON is typed against declared schemas, change feeds are
applied as type 1 or type 2 tables, snapshots are compared, and domain
payloads (clinical bundles, imaging metadata, historian readings, surveys,
CRM objects, chat messages, analytics exports) are reshaped into tables.
Everything is expressed with DataFrames and Structured Streaming.
"""

__version__ = "0.1.0"
