"""Named jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one parquet file per table: messages, corpus, tweets,
popular and event_counts.
"""
