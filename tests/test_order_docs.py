"""Order documents against SQL, and parsing cases built here (the document
texts are made up for the test)."""

import pytest

from conftest import check_against_sql
from ledgerlake.plans import order_docs

CASES = [
    (order_docs.order_doc_flatten, order_docs.ORDER_DOC_FLATTEN_SQL),
    (order_docs.order_doc_headers, order_docs.ORDER_DOC_HEADERS_SQL),
    (order_docs.multi_source_ingest, order_docs.MULTI_SOURCE_INGEST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_docs_match_sql(spark, data_dir, query, sql):
    check_against_sql(spark, data_dir, query, sql)


def test_trailing_commas_and_strings(spark):
    docs = spark.createDataFrame([
        (1, '{"order_id": 5, "customer": {"id": 9, "name": "A, }"}, "items": [{"product_name": "x", "quantity": 2, "price": 1.5},], "payment_method": "upi",}'),
        (2, '{"order_id": 6, "items": [{"product_name": "y"'),
        (3, '{"order_id": 7, "items": []}'),
    ], "doc_id long, body string").withColumn("received_at", __import__("pyspark.sql.functions", fromlist=["x"]).current_timestamp())
    parsed = order_docs.parse_docs(docs)
    items = order_docs.flatten_items(parsed).collect()
    assert [(r.doc_id, r.item_index, r.customer_name, r.quantity) for r in items] == [(1, 0, "A, }", 2)]
    heads = {r.doc_id: r.item_count for r in order_docs.doc_headers(parsed).collect()}
    assert heads == {1: 1, 3: 0}
