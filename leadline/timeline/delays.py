"""Where in the workflow time is lost: by stage, team, month and line.

The reports first reduce the stage rows by partial aggregation. Their windows then run over at
most one row per stage and month, or per stage and number of days, however many lines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.domain import LINE_KEY
from leadline.functions.sql import array_of, days_between, literal
from leadline.operators.lookups import Lookup, join_lookups
from leadline.timeline.dependencies import stage_team_sql
from leadline.timeline.propagation import Timeline
from leadline.trackers.mappings import get_last_per_key

# A stage whose turn has come but that is not done.
IS_WAITING = "method = 'Projected' AND status = 'Active'"

PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}


def compute_run_totals(timeline: Timeline) -> DataFrame:
    """One row with the number of lines, of measured stages, their days of delay and the methods used."""
    return timeline.rows(carry=()).selectExpr(
        f"count(*) DIV {len(timeline.graph.stages)} AS line_count",
        "count(delay_days) AS stages_with_delay",
        "coalesce(sum(delay_days), 0) AS total_delay_days",
        *(
            f"count_if(method = '{method}') AS {method.lower()}"
            for method in ("Projected", "Actual", "Adjusted")
        ),
    )


def classify_delays(timeline: Timeline, mappings: DataFrame) -> DataFrame:
    """Each stage with a target as delayed, early, on time, pending or overdue.

    A stage that cannot start yet is nobody's fault, so its days are hidden unless the buffers
    sheet asks to keep them.
    """
    now = timeline.rules.now
    kept = Lookup(
        ["stage_id"], get_last_per_key(mappings, "buffers", keep_future="keep_future")
    )
    stages = join_lookups(
        timeline.rows().where("target_ts IS NOT NULL"), kept, spread_by=LINE_KEY
    )
    return stages.selectExpr(
        *LINE_KEY,
        "stage_id",
        f"""CASE WHEN delay_days > 0 THEN 'delayed' WHEN delay_days < 0 THEN 'early' WHEN delay_days = 0 THEN 'on_time'
                 WHEN target_ts < {now} THEN 'pending_overdue' ELSE 'pending' END AS delay_class""",
        f"""CASE WHEN status = 'Future' AND keep_future IS DISTINCT FROM 1 THEN NULL
                 WHEN actual_ts IS NOT NULL THEN delay_days
                 WHEN target_ts < {now} THEN {days_between(now, "target_ts")} END AS shown_days""",
    )


def rank_bottlenecks(timeline: Timeline) -> DataFrame:
    """Each team's stages ranked by the days they were late, with the work now waiting at each."""
    graph = timeline.graph
    stages = timeline.rows(carry=()).selectExpr(
        "stage_id",
        "delay_days",
        f"{IS_WAITING} AS is_waiting",
        f"target_ts < {timeline.rules.now} AS is_due",
    )
    every_stage = stages.sparkSession.sql(
        f"SELECT explode({array_of(map(literal, graph.places))}) AS stage_id"
    )
    totals = (
        stages.unionByName(every_stage, allowMissingColumns=True)
        .groupBy("stage_id")
        .agg(
            F.expr("count(delay_days) AS measured"),
            F.expr("count_if(delay_days > 0) AS delayed"),
            F.expr("sum(greatest(delay_days, 0)) AS late_days"),
            F.expr("avg(delay_days) AS mean_delay"),
            F.expr("count_if(is_waiting) AS waiting"),
            F.expr("count_if(is_waiting AND is_due) AS overdue"),
        )
    )
    owned = totals.selectExpr(
        "stage_id",
        f"{stage_team_sql(graph, 'stage_id')} AS team_owner",
        *totals.columns[1:],
    )
    team = Window.partitionBy("team_owner")
    return owned.withColumns(
        {
            "team_rank": F.row_number().over(
                team.orderBy(F.desc("late_days"), "stage_id")
            ),
            "team_share": F.try_divide("late_days", F.sum("late_days").over(team)),
        }
    )


def flag_critical_and_overdue(timeline: Timeline) -> DataFrame:
    """All stages, with ``is_critical`` and, for those waiting past their target, ``overdue_days``."""
    now = timeline.rules.now
    critical = [
        stage.stage_id for stage in timeline.graph.stages if stage.critical_path
    ]
    return timeline.rows().withColumns(
        {
            "is_critical": F.col("stage_id").isin(critical),
            "overdue_days": F.expr(
                f"IF({IS_WAITING} AND target_ts < {now}, {days_between(now, 'target_ts')}, NULL)"
            ),
        }
    )


def summarize_critical_delays(timeline: Timeline) -> DataFrame:
    """Per line that is late on the critical path: how often, by how much, and where most."""
    stage_ids = sorted(timeline.graph.places)
    rank = f"array_position({array_of(map(literal, stage_ids))}, stage_id)"
    stages = flag_critical_and_overdue(timeline).selectExpr(
        "*", "coalesce(delay_days, overdue_days) AS days", f"{rank} AS rank"
    )
    late = stages.where("is_critical AND days > 0")
    # The worst stage is found by its rank among the ids, so that all aggregates are numbers and need no sort.
    lines = late.groupBy(*LINE_KEY).agg(
        F.count("delay_days").alias("delayed_stages"),
        F.count("overdue_days").alias("overdue_stages"),
        F.sum("days").alias("total_days"),
        F.max("days").alias("worst_days"),
        F.expr(f"max_by(rank, days * {len(stage_ids)}L - rank) AS worst_rank"),
    )
    return lines.selectExpr(
        *LINE_KEY,
        "delayed_stages",
        "overdue_stages",
        "total_days",
        f"{array_of(map(literal, stage_ids))}[worst_rank - 1] AS worst_stage",
        "worst_days",
        f"{stage_team_sql(timeline.graph, 'worst_stage')} AS worst_team",
    )


def compute_monthly_trend(timeline: Timeline) -> DataFrame:
    """Each stage's delays by the month it was completed in, against the two months before."""
    measured = timeline.rows(carry=()).where("delay_days IS NOT NULL")
    months = measured.groupBy(
        "stage_id", F.expr("trunc(CAST(actual_ts AS DATE), 'month') AS month_start")
    ).agg(
        F.expr("count(*) AS completed"),
        F.expr("count_if(delay_days > 0) AS delayed"),
        F.expr("sum(delay_days) AS days"),
    )
    by_month = Window.partitionBy("stage_id").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )
    quarter = by_month.rangeBetween(-2, 0)
    month_before = by_month.rangeBetween(-1, -1)
    return months.withColumns(
        {
            "mean_delay": F.col("days") / F.col("completed"),
            "rolling_mean": F.sum("days").over(quarter)
            / F.sum("completed").over(quarter),
            "previous_mean": F.sum("days").over(month_before)
            / F.sum("completed").over(month_before),
        }
    ).drop("days")


def compute_delay_percentiles(timeline: Timeline) -> DataFrame:
    """Median and tail delays per stage and incoterm, and per stage over all incoterms (null ``inco``).

    Delays are whole days, so a histogram is as small as a sketch would be, and it is exact.
    """
    measured = timeline.rows(carry=["inco"]).where("delay_days IS NOT NULL")
    by_incoterm = measured.groupBy("stage_id", "inco", "delay_days").count()
    histogram = (
        by_incoterm.withColumn("inco", F.expr("explode(array(inco, NULL))"))
        .groupBy("stage_id", "inco", "delay_days")
        .agg(F.sum("count").alias("stages"))
    )
    group = Window.partitionBy("stage_id", "inco")
    cumulative = histogram.withColumns(
        {
            "measured": F.sum("stages").over(group),
            "up_to_here": F.sum("stages").over(group.orderBy("delay_days")),
        }
    )
    return cumulative.groupBy("stage_id", "inco", "measured").agg(
        *(
            F.expr(
                f"min(IF(100 * up_to_here >= {percent} * measured, delay_days, NULL)) AS {name}"
            )
            for name, percent in PERCENTILES.items()
        )
    )
