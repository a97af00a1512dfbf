"""Daily traffic totals per channel, updated incrementally from the raw app log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from dimsync.facts.traffic import parse_logs
from dimsync.functions.casts import safe_cast
from dimsync.functions.json_text import is_object, members, text_of
from dimsync.functions.times import to_utc_date
from dimsync.plans.concurrent import run_concurrently
from dimsync.plans.pruning import build_key_filter
from dimsync.plans.small import broadcast_if_small
from dimsync.plans.staging import materialize, precomputed
from dimsync.sinks.quarantine import QUARANTINE
from dimsync.sinks.tables import AppendTable, TotalsTable
from dimsync.sources.topics import RECORD_SCHEMA, Broker, Subscription
from dimsync.streaming.consumer import TopicConsumer
from dimsync.streaming.job import JobSettings

_GROUP_SCHEMA = "visit_day DATE, channel STRING"
_GROUP_KEYS = ("visit_day", "channel")
_VISIT_KEYS = ["mid", *_GROUP_KEYS]
# Maps each count measure to the field that must be a JSON object for a record to be counted.
_COUNT_MEASURE_FIELDS = {"starts": "start", "page_views": "page", "errors": "err"}
_MEASURES = (*_COUNT_MEASURE_FIELDS, "stay_ms", "visitors", "new_visitors")


class ChannelSummary(TopicConsumer):
    """Maintain ``dws_traffic_channel``, with exact counts of unique and new visitors.

    The job stores the days and channels on which each device was seen. Each batch reads that state
    for its own devices and applies the resulting deltas to the totals. A late record can therefore
    move a device's first visit day, retracting it from the new visitors of the previous first day.
    Records that are malformed, or lack a device ID or event time, are quarantined.
    """

    def __init__(
        self, settings: JobSettings, broker: Broker, subscription: Subscription
    ):
        super().__init__(settings, broker, subscription)
        totals = TotalsTable(
            self.namespace, "dws_traffic_channel", _GROUP_SCHEMA, _MEASURES
        )
        visits = AppendTable(
            self.state, "visits", f"mid STRING, {_GROUP_SCHEMA}", sort_by=["mid"]
        )
        self._totals, self._visits = self.owns(totals), self.owns(visits)
        self.quarantine = self.owns(AppendTable(self.state, QUARANTINE, RECORD_SCHEMA))

    def deliver(self, records: DataFrame, batch_id: int) -> None:
        with precomputed(_with_measures(records)) as logs:
            valid_logs = logs.filter("is_usable")
            visits = materialize(valid_logs.select(_VISIT_KEYS).distinct())
            devices = broadcast_if_small(visits.select("mid"))
            candidate_visits = self._visits.entries(before=batch_id).filter(
                build_key_filter(visits, "mid")
            )
            known_visits = materialize(
                candidate_visits.join(devices, "mid", "left_semi")
            )
            new_visits = materialize(
                visits.join(known_visits, _VISIT_KEYS, "left_anti")
            )
            visitor_deltas = _compute_visitor_deltas(
                known_visits.union(new_visits), 1
            ).union(_compute_visitor_deltas(known_visits, -1))
            increments = valid_logs.unionByName(
                visitor_deltas, allowMissingColumns=True
            )
            run_concurrently(
                self.spark,
                lambda: self._totals.add(increments, batch_id),
                lambda: self._visits.write(new_visits, batch_id),
                lambda: self.quarantine.write(logs.filter(~col("is_usable")), batch_id),
            )

    def result(self) -> DataFrame:
        return self._totals.read()


def _with_measures(records: DataFrame) -> DataFrame:
    """Parse records and add measure columns. Only invalid records keep their raw ``value``."""

    def build_indicator(field: str) -> Column:
        return is_object(col("log")[field]).cast("INT")

    is_valid = (
        ~col("malformed") & col("mid").isNotNull() & col("event_time").isNotNull()
    )
    measures = {
        "is_usable": is_valid,
        "value": when(~is_valid, col("value")),
        "visit_day": to_utc_date("event_time"),
        "channel": coalesce("channel", lit("")),
        "stay_ms": safe_cast(text_of(members(col("log.page"))["stay_ms"]), "INT"),
        **{
            name: build_indicator(field)
            for name, field in _COUNT_MEASURE_FIELDS.items()
        },
    }
    return parse_logs(records).withColumns(measures).drop("log")


def _compute_visitor_deltas(visits: DataFrame, weight: int) -> DataFrame:
    """Compute each visit's weighted contribution to the visitor counts of its day and channel.

    ``visits`` must hold the full visit history of the devices it contains.
    """
    first_days = visits.groupBy("mid").agg(F.min("visit_day").alias("first_day"))
    is_new = col("visit_day") == col("first_day")
    counts = lit(weight).alias("visitors"), when(is_new, weight).alias("new_visitors")
    return visits.join(first_days, "mid").select(*_GROUP_KEYS, *counts)
