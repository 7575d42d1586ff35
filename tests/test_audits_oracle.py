"""Audits against their DuckDB statements, on the clean and the dirty tables."""

import pytest

from catalog_docs.plans import audits, expected_sql
from tests.oracle import assert_same

AUDITS = {
    "orphan_columns": (audits.orphan_columns, ["table_key", "column_rows", "distinct_columns"]),
    "tables_without_columns": (audits.tables_without_columns, ["gdid", "table_rows"]),
    "column_count_mismatch": (audits.column_count_mismatch, ["gdid", "table_cols", "actual_columns"]),
    "table_count_mismatch": (audits.table_count_mismatch, ["gdid", "db_name", "table_number", "actual_tables"]),
    "column_table_engine_mismatch": (audits.column_table_engine_mismatch, ["gdid", "column_engine", "table_engine"]),
    "column_name_case_collisions": (audits.column_name_case_collisions, ["table_gdid", "folded_name", "spellings"]),
    "ambiguous_database_names": (audits.ambiguous_database_names, ["db_name", "databases", "engines", "tables"]),
    "column_position_ties": (audits.column_position_ties, ["table_key", "col_index", "columns", "names"]),
    "database_of_tables": (audits.database_of_tables, ["gdid", "db_name", "database_ids", "resolution"]),
    "gdid_md5_check": (audits.gdid_md5_check, ["source", "gdid", "gdid_md5", "reason", "rows"]),
    "duplicate_resources": (audits.duplicate_resources, ["source", "p_day", "gdid", "rows", "versions"]),
    "engine_value_audit": (audits.engine_value_audit, ["source", "engine", "rows", "recognized"]),
    "late_snapshot_rows": (audits.late_snapshot_rows, ["source", "p_day", "late_rows", "late_gdids", "last_etl_time"]),
    "registry_location_audit": (audits.registry_location_audit, ["p_day", "location", "expected"]),
    "detail_count_reconciliation": (audits.detail_count_reconciliation,
                                    ["resource_type", "input_rows", "output_rows", "balanced"]),
    "detail_document_check": (audits.detail_document_check, ["resource_type", "rows", "bad_rows"]),
}


def test_ambiguous_names_where_they_occur(spark, data_root):
    root = str(data_root / "sf0.1")
    df = audits.ambiguous_database_names(spark, root)
    assert df.count() >= 1
    assert_same(df, root, expected_sql("ambiguous_database_names"), ["db_name", "databases", "engines", "tables"])
