"""Named analyses over a folder of tables.

Each public function takes ``(spark, root)``, reads the tables stored under
``root`` as ``<name>.parquet`` and returns a lazy DataFrame.
"""
