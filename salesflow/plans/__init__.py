"""Named jobs over a folder of raw tables: ``job(spark, root) -> DataFrame``.

Each job reads the tables it needs from ``root`` with fixed schemas and
returns a lazy DataFrame; nothing is collected.
"""
