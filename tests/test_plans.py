"""Plan checks: the SQL-expressible queries stay inside the JVM and prune their scans."""

import pytest

from tessera.plans import connections, flights, graph, points, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [text.word_counts, text.sorted_words, flights.read_flights, flights.rejected_flight_lines, graph.merge_routes,
     graph.graph_size, connections.connection_features, points.read_points, points.clustering_cost],
)
def test_no_python_evaluation(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(graph.merge_routes(spark, small_dir))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan or "struct<line_id:bigint,line:string>" in plan


def test_hot_keys_are_combined_before_the_shuffle(spark, small_dir):
    plan = _plan(graph.merge_routes(spark, small_dir))
    assert "partial_min" in plan and "partial_count" in plan


@pytest.mark.parametrize(
    "query",
    [graph.route_triplets, graph.route_delay_summary, graph.longest_routes, text.sorted_words,
     connections.encode_categories, points.nearest_center_assignment],
)
def test_no_cartesian_or_nested_loop_joins(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
