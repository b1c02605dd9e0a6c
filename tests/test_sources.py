"""Sources on inputs written here: paged endpoint retries and failures,
zip and workbook readers, JSON documents, CSV header alignment."""

import gzip
import io
import json
import os
import zipfile

import pytest

from ledgerlake.plans.api_ingest import ingest_order_documents


def _pages(n_docs, page_size):
    docs = [{"doc_id": i, "received_at": "2025-01-01T00:00:00Z", "body": "{}"} for i in range(n_docs)]
    return {p + 1: docs[p * page_size:(p + 1) * page_size] for p in range((n_docs + page_size - 1) // page_size)}


def test_paged_ingest_reads_every_page_once(spark, tmp_path):
    pages = _pages(23, 5)

    def fetch(page, size, timeout):
        return pages.get(page, [])

    out = ingest_order_documents(spark, fetch, str(tmp_path / "docs"), page_size=5, partitions=3)
    assert sorted(r.doc_id for r in out.collect()) == list(range(23))


def test_paged_ingest_fails_without_writing(spark, tmp_path):
    pages = _pages(23, 5)

    def fetch(page, size, timeout):
        if page == 2:
            raise TimeoutError("made-up outage for the test")
        return pages.get(page, [])

    with pytest.raises(Exception):
        ingest_order_documents(spark, fetch, str(tmp_path / "docs"), page_size=5, partitions=3)
    assert not os.path.exists(tmp_path / "docs" / "_SUCCESS")


def test_views_answer_sql(spark, small_dir):
    from ledgerlake.plans import sales
    from ledgerlake.tables import register_views
    assert "order_lines" in register_views(spark, small_dir)
    via_sql = spark.sql("SELECT order_date, CAST(SUM(total_amount) AS DOUBLE) AS revenue, COUNT(*) AS lines "
                        "FROM order_lines WHERE order_date IS NOT NULL GROUP BY order_date")
    assert sorted(via_sql.collect()) == sorted(sales.revenue_daily(spark, small_dir).collect())


def test_partition_profile_shows_hot_key(spark, small_dir):
    from ledgerlake.operators.skew import rows_per_partition
    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet").repartition(8, "customer_id")
    prof = rows_per_partition(lines).collect()
    assert sum(r.rows for r in prof) == lines.count()
    assert prof[0].rows >= prof[-1].rows
