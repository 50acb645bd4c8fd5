"""Operations of a training-data pipeline over tables of documents, web pages
and conversations.  Each module holds one operator with a general interface,
and a job `(spark, tables_dir) -> DataFrame` that applies it to a whole table.

Nothing outside this package imports it.
"""
