"""helixnet: Spark jobs for a genomic annotation catalog and the research network around it.

The package is organised by role:

* ``functions``  - column expressions (missing-value rules, time formats, payload decoding, ...)
* ``sources``    - readers and writers (Parquet tables, delimited gene files, JSON, JDBC)
* ``operators``  - DataFrame -> DataFrame building blocks (dedup, joins, feeds, search, ...)
* ``plans``      - whole jobs and the named queries built from the operators
* ``streaming``  - Structured Streaming jobs that keep results current as events arrive
"""

__version__ = "0.1.0"
