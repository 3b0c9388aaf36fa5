"""Streaming jobs that maintain result tables. Each processes the whole feed and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markroute.queries.dataset import read_table, stream_table
from markroute.queries.shared_sql import WITH_MESSAGES
from markroute.storage import new_scratch_path
from markroute.streaming.alerts import LowShareAlerts
from markroute.streaming.counts import HourlyRouteCounts
from markroute.streaming.labels import LabelsInForce
from markroute.streaming.latest import LatestMarks
from markroute.streaming.recoveries import LowRecoveries
from markroute.streaming.sessions import GradingSessions
from markroute.streaming.streaks import LowStreaks


def stream_route_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per branch, hour and mark, for live traffic monitoring."""
    counts = HourlyRouteCounts(spark, new_scratch_path(spark, "counts"))
    feed = stream_table(spark, data_dir, "grade_messages")
    scale = read_table(spark, data_dir, "mark_scale")
    counts.start(feed, scale).awaitTermination()
    return counts.read()


HOURLY_ROUTE_COUNTS_SQL = f"""{WITH_MESSAGES}
SELECT date_trunc('hour', publish_time) AS hour_start, mark, route, satisfaction, count(*) AS n_rows
FROM routed GROUP BY ALL"""


def stream_latest_mark_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each respondent's latest grade and label. A late or duplicate message never overwrites a newer one."""
    marks = LatestMarks(spark, new_scratch_path(spark, "marks"))
    feed = stream_table(spark, data_dir, "grade_messages")
    scale = read_table(spark, data_dir, "mark_scale")
    marks.start(feed, scale).awaitTermination()
    return marks.read()


LATEST_MARKS_SQL = f"""{WITH_MESSAGES}
SELECT respondent_id, message_id, publish_time, mark, satisfaction FROM routed WHERE respondent_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY respondent_id ORDER BY publish_time DESC, message_id DESC) = 1"""


def stream_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid message as of its publish time, with scale edits arriving on a second stream."""
    labels = LabelsInForce(spark, new_scratch_path(spark, "labels"))
    feed = stream_table(spark, data_dir, "grade_messages")
    edits = stream_table(spark, data_dir, "scale_edits")
    labels.start(
        feed, read_table(spark, data_dir, "mark_scale"), edits
    ).awaitTermination()
    return labels.read()


LABELS_AS_OF_PUBLISH_SQL = f"""{WITH_MESSAGES}
SELECT message_id, m.mark, if(edit_id IS NULL, s.satisfaction, e.satisfaction) AS satisfaction, edit_id
FROM messages m
LEFT JOIN mark_scale s ON m.mark = s.mark
LEFT JOIN scale_edits e ON m.mark = e.mark AND edited_at <= publish_time
WHERE m.mark IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY edited_at DESC, edit_id DESC) = 1"""


def stream_low_share_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 24-hour sliding windows in which an outlet received at least 10 grades, at least 60% of them low."""
    alerts = LowShareAlerts(spark, new_scratch_path(spark, "alerts"))
    alerts.start(stream_table(spark, data_dir, "grade_messages")).awaitTermination()
    return alerts.read()


LOW_SHARE_ALERTS_SQL = f"""{WITH_MESSAGES},
windowed AS (
    SELECT outlet_id, mark,
        date_trunc('day', graded_at) + to_hours(hour(graded_at) // 6 * 6 - unnest([0, 6, 12, 18])) AS window_start
    FROM grades WHERE outlet_id IS NOT NULL AND graded_at IS NOT NULL)
SELECT outlet_id, window_start, count(*) AS n_grades, count(*) FILTER (mark <= 3) AS n_low
FROM windowed GROUP BY ALL HAVING n_grades >= 10 AND 5 * n_low >= 3 * n_grades"""


def stream_grading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize grades into one row per visit with its final grade, so repeated submissions count once."""
    sessions = GradingSessions(spark, new_scratch_path(spark, "sessions"))
    sessions.start(stream_table(spark, data_dir, "grade_messages")).awaitTermination()
    return sessions.read()


GRADING_SESSIONS_SQL = f"""{WITH_MESSAGES},
gaps AS (
    SELECT *, graded_at > lag(graded_at) OVER visitor + INTERVAL 30 MINUTES AS opens
    FROM grades WHERE respondent_id IS NOT NULL AND outlet_id IS NOT NULL AND graded_at IS NOT NULL
    WINDOW visitor AS (PARTITION BY respondent_id, outlet_id ORDER BY graded_at, message_id)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER visitor AS session FROM gaps
    WINDOW visitor AS (PARTITION BY respondent_id, outlet_id ORDER BY graded_at, message_id))
SELECT respondent_id, outlet_id, min(graded_at) AS first_at, max(graded_at) AS last_at, count(*) AS n_messages,
    last(mark ORDER BY graded_at, message_id) AS final_mark
FROM numbered GROUP BY respondent_id, outlet_id, session"""


def stream_low_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive low grades per respondent, which indicate churn risk."""
    streaks = LowStreaks(spark, new_scratch_path(spark, "streaks"))
    streaks.start(stream_table(spark, data_dir, "grade_messages")).awaitTermination()
    return streaks.read()


LOW_STREAKS_SQL = f"""{WITH_MESSAGES},
numbered AS (
    SELECT *, count(*) FILTER (mark > 3) OVER (PARTITION BY respondent_id ORDER BY publish_time, message_id) AS highs
    FROM grades WHERE respondent_id IS NOT NULL)
SELECT respondent_id, first(message_id ORDER BY publish_time, message_id) AS first_message_id,
    last(message_id ORDER BY publish_time, message_id) AS last_message_id, count(*) AS n_messages
FROM numbered WHERE mark <= 3 GROUP BY respondent_id, highs HAVING count(*) >= 3"""


def stream_low_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each low grade to the respondent's next high grade within a week, if any, to track recoveries."""
    recoveries = LowRecoveries(spark, new_scratch_path(spark, "recoveries"))
    recoveries.start(stream_table(spark, data_dir, "grade_messages")).awaitTermination()
    return recoveries.read()


LOW_RECOVERIES_SQL = f"""{WITH_MESSAGES}
SELECT low.message_id, low.respondent_id, high.message_id AS recovery_id, high.publish_time AS recovered_at
FROM grades low LEFT JOIN (FROM grades WHERE mark > 3) high ON low.respondent_id = high.respondent_id
    AND high.publish_time > low.publish_time AND high.publish_time <= low.publish_time + INTERVAL 168 HOURS
WHERE low.mark <= 3 AND low.respondent_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY low.message_id ORDER BY high.publish_time, high.message_id) = 1"""
