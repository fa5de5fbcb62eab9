"""Scalar functions and the language-aware client order."""

import math

from pyspark.sql import functions as F

from tests.tables import client, write_tables
from tidemark import jobs
from tidemark.functions import as_link, is_blank_key, money


def test_money_rounds_like_a_numeric_cast(spark):
    values = [1.005, 2.675, -0.125, 1.0049999999999997, 0.0, None, math.nan, math.inf, -math.inf, 1e20, -3e21, 12345.675]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(money("x")).collect()]
    assert got == [1.01, 2.68, -0.13, 1.01, 0.0, None, None, None, None, 1e20, -3e21, 12345.68]


def test_links_and_blank_keys(spark):
    df = spark.createDataFrame([("rec1",), (None,), ("",), (" ",)], "k string")
    rows = df.select(as_link("k").alias("l"), is_blank_key("k").alias("b")).collect()
    assert [r["l"] for r in rows] == [["rec1"], [None], [""], [" "]]
    assert [r["b"] for r in rows] == [False, True, True, False]


def test_collated_order_treats_composed_and_decomposed_alike(spark, tmp_path):
    folder = write_tables(
        spark,
        str(tmp_path),
        client_accounts=[
            client(4, "école"),      # composed é
            client(3, "école"),     # e + combining acute accent
            client(5, "Ecole"),
            client(6, "ecole"),
            client(7, None),
            client(8, "Zed"),
        ],
    )
    rows = jobs.clients_by_collated_name(spark, folder).collect()
    assert [r["client_id"] for r in sorted(rows, key=lambda r: r["position"])] == [6, 5, 3, 4, 8, 7]
    binary = jobs.client_list(spark, folder).orderBy("position").select(F.col("client_id")).collect()
    assert [r[0] for r in binary] == [5, 8, 6, 3, 4, 7]
