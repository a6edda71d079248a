from panelkit.operators.snapshots import current_files, current_lines
from panelkit.sources.tables import league_lines


def test_superseded_lines_are_dropped_before_any_shuffle(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        lines = league_lines(spark, sf001)
        lines = current_lines(lines, files=current_files(lines))
        lines.count()
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
