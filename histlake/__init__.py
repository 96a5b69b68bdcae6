"""Historical analytics tables from batch feeds, on PySpark.

Subpackages: `functions` (column expressions), `operators` (DataFrame
operators), `sources` (files, REST chains, JDBC), `plans` (the jobs) and
`streaming` (Structured Streaming jobs). Entity contracts live in
`histlake.contracts`.
"""

__version__ = "0.1.0"
