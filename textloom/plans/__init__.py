"""End-to-end jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``), reads what it needs with explicit schemas, and
returns its result as a DataFrame.  Side outputs (quarantined records,
exported text files, appended collections) go to ``out_dir`` or, by default,
to a fresh folder under the session's checkpoint folder.
"""
