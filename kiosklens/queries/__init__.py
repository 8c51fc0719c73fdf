"""Entry points for every job and report, called as ``query(spark, tables)`` on an input folder.

Queries that write output use a new folder under ``spark.checkpoint.dir``. To set the output paths
yourself, call the job in ``kiosklens.plans`` or ``kiosklens.streaming`` directly.

Each query whose result can be specified exactly has a ``<QUERY>_SQL`` reference implementation in
plain DuckDB SQL. It favours clarity over scalability, and the tests compare the query against it.
"""

from datetime import date

DEFAULT_RUN_DATE = date(2024, 11, 18)
