"""Alerts over user events, raised by a table function that reads each user's errors in order."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.files import EXACT_JSON, json_scan, write_target_size
from tablewright.tables import read_table, run_folder

MICROSECONDS = 1_000_000


@F.udtf(returnType="user_id bigint, alert_us bigint, event_id bigint, n_muted bigint")
class MutedAlerts:
    """Rows user_id, us, event_id, mute_us of one user in time order; an alert mutes the next ``mute_us`` microseconds.

    Holds one alert and the ids that it muted, never a user's whole history.
    """

    def __init__(self):
        self.alert, self.muted = None, set()

    def eval(self, row: Row) -> Iterator[tuple]:
        if self.alert is None or row["us"] >= self.alert["us"] + row["mute_us"]:
            yield from self.terminate()
            self.alert, self.muted = row, set()
        elif row["event_id"] != self.alert["event_id"]:
            self.muted.add(row["event_id"])

    def terminate(self) -> Iterator[tuple]:
        if self.alert is not None:
            yield self.alert["user_id"], self.alert["us"], self.alert["event_id"], len(self.muted)


def error_alerts_muted(events: DataFrame, mute_hours: int = 24) -> DataFrame:
    """One alert for a user's error, and how many further errors the hours after it kept silent."""
    errors = events.where((F.col("event_type") == "error") & F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    rows = errors.select(
        "user_id", F.unix_micros(F.col("ts").cast("timestamp")).alias("us"), "event_id", F.lit(mute_hours * 3600 * MICROSECONDS).alias("mute_us")
    ).distinct()
    alerts = MutedAlerts(rows.asTable().partitionBy("user_id").orderBy("us", "event_id"))
    return alerts.select("user_id", F.timestamp_micros("alert_us").cast("timestamp_ntz").alias("alert_ts"), "event_id", "n_muted")


def events_json_exchange_job(spark: SparkSession, data_dir: str, file_bytes: int = 128 << 20) -> DataFrame:
    """Hand the events over as JSON Lines files of about ``file_bytes`` and load them back unchanged."""
    events, out = read_table(spark, data_dir, "events"), run_folder(spark, "events-json")
    write_target_size(events, out, file_bytes, "json", **EXACT_JSON)
    return json_scan(spark, out, events.schema, **EXACT_JSON)


def error_alerts_muted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_alerts_muted(read_table(spark, data_dir, "events", "event_id", "ts", "user_id", "event_type"))


#: Each round finds a user's next alert: the first error 24 hours or more after the last one.
ERROR_ALERTS_MUTED_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT user_id, ts, event_id FROM events WHERE event_type = 'error' AND ts IS NOT NULL AND user_id IS NOT NULL),
a AS (
  SELECT user_id, min((ts, event_id)) AS a FROM e GROUP BY 1
  UNION ALL
  SELECT a.user_id, (SELECT min((ts, event_id)) FROM e WHERE e.user_id = a.user_id AND ts >= a.a[1] + INTERVAL 24 HOUR) FROM a WHERE a.a IS NOT NULL)
SELECT user_id, a[1] AS alert_ts, a[2] AS event_id,
       (SELECT count(DISTINCT event_id) FROM e WHERE e.user_id = a.user_id AND (ts, event_id) > a.a AND ts < a.a[1] + INTERVAL 24 HOUR AND event_id <> a.a[2]) AS n_muted
FROM a WHERE a IS NOT NULL
"""

EVENTS_JSON_EXCHANGE_SQL = "SELECT * FROM events"
