"""Inputs and interruptions that the warehouse tables do not show."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ecolens.functions import columns as C
from ecolens.operators import graph_algorithms as A
from ecolens.session import work_dir
from ecolens.sources import sinks as S


def test_only_one_whole_json_value_is_valid(spark):
    texts = {'{"a": 1}': True, ' {"a": [1, "]"]} ': True, '{"a": 1} junk': False, '{"a": 1}{"a": 2}': False,
             '{"a": 1}, {"a": 2}': False, "{'a': 1}": False, '{"a": 1': False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.ok for r in rows.select("text", C.is_one_json_value("text").alias("ok")).collect()} == texts


def test_csv_keeps_nulls_empty_texts_and_backslashes_apart(spark):
    rows = [(1, None), (2, ""), (3, "\\N"), (4, " a\n\"b\", "), (5, "null")]
    path = work_dir(spark, "csv-test")
    S.write_csv(spark.createDataFrame(rows, "id int, text string"), path)
    assert sorted(map(tuple, S.read_csv(spark, path).select(F.col("id").cast("int"), "text").collect())) == rows


def test_components_and_paths_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1, 1.0) for i in range(12)] + [(20, 21, 1.0)], "src int, dst int, cost double")
    found = {r.repo_id: r.component for r in A.connected_components(chain).collect()}
    assert found == {**{i: 0 for i in range(13)}, 20: 20, 21: 20}


def test_louvain_reports_a_limit_that_it_reaches(spark):
    groups = [(a + g, b + g, 1) for g in (0, 10, 20) for a in range(5) for b in range(a + 1, 5)]
    edges = spark.createDataFrame([*groups, (0, 10, 1), (10, 20, 1)], "src bigint, dst bigint, weight int")
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("repo_id")).distinct()
    found = {r.repo_id: r.community for r in A.louvain(vertices, edges).collect()}
    assert found == {g + i: g for g in (0, 10, 20) for i in range(5)}
    with pytest.raises(A.NotConverged):
        A.louvain(vertices, edges, max_iter=1)
