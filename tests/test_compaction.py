"""Compacting published days: few files, the same rows, and readers that never see anything in between."""

import collections

import pytest
from catalog_docs.plans.compaction import compact_published_days
from catalog_docs.plans.detail import resource_detail

D1, D2, D3 = "2024-03-01", "2024-03-02", "2024-03-03"


def test_no_table(spark, scratch):
    assert compact_published_days(spark, f"{scratch}/none").collect() == []
