"""Flatten daily data-catalog snapshots into one table of JSON resource documents.

Each day a warehouse exports three snapshots of its catalog: databases, tables
and columns.  ``catalog_docs`` turns one day of those snapshots into the
seven-column *resource detail* table (one JSON document per resource row, with
every table's column list nested in its document), publishes it as one Parquet
partition per day, and offers the audits and reports a catalog team runs over
the same snapshots.  Everything is expressed with built-in DataFrame
operations so Catalyst can prune, push down and plan the shuffles.
"""

__version__ = "0.1.0"
