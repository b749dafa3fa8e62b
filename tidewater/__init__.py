"""tidewater: table synchronisation and load analytics as Spark DataFrame jobs.

The package reads full, daily or ranged slices of sharded tables, warehouse
files and document collections; conforms them to a target schema and reports
drift; keeps the latest row per key and reshards it by key; loads results by
append, partition overwrite, upsert or window replacement; and reports on the
run ledger and on exports. Every operator is a plain ``DataFrame -> DataFrame``
function that runs inside the caller's ``SparkSession``.
"""

__version__ = "0.1.0"
