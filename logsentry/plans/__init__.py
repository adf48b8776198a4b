"""Ready-made jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds one Parquet table per name (``login_events.parquet``,
``topic_messages.parquet``, ...). Jobs that write (archives, counter stores,
SQL tables, search documents, streams) write under the session's checkpoint
folder and return what they wrote, read back.

``sql/`` holds, for many jobs, an independent SQL statement of the same
result over the same tables, used to check the DataFrame plans.
"""
