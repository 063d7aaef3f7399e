"""Streaming jobs that index OAI-PMH records and track harvest progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwork.functions.oai import dc_map
from shelfwork.operators.lookup import lookup
from shelfwork.operators.ranking import latest_per_key
from shelfwork.operators.rows import cached
from shelfwork.plans.harvest.envelopes import deduplicate_envelopes, extract_oai_records
from shelfwork.plans.harvest.jobs import DIRECT_TARGET, json_to_field_arrays
from shelfwork.plans.harvest.versions import (
    VERSION_ORDER,
    latest_versions,
    extract_record_versions,
)
from shelfwork.scratch import new_scratch_path, measure_materialized
from shelfwork.sinks.bulk import BulkFolder, json_to_actions
from shelfwork.sinks.delivery import Delivery, SearchCluster, replies_by
from shelfwork.sinks.merged import MergeOnReadTable
from shelfwork.sinks.stages import (
    QUARANTINE,
    filter_accepted,
    filter_quarantined,
    read_stage,
)
from shelfwork.sources.tables import read_table
from shelfwork.streaming.running import for_each_batch, replay, state_on_disk

_SECONDS_PER_DAY = 86_400


class HarvestIndexer:
    """Syncs an index with a stream of envelopes, writing each batch's changes as bulk actions.

    The `versions` table tracks the last version sent for each id, so duplicate and stale versions
    are skipped. If `cluster` is set, each batch is posted before the next one starts. `cluster` may
    also be a response log with the `index_replies` schema. Every batch is joined to that log, so
    prepare a large one with `replies_by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        target: str = DIRECT_TARGET,
        cluster: SearchCluster | DataFrame | None = None,
    ):
        self.output = output
        self.cluster = cluster
        self.bulk = BulkFolder(spark, f"{output}/bulk", target)
        self.delivery = Delivery(self.bulk, output)
        schema = "id string, datestamp string, envelope_id bigint"
        self.versions = MergeOnReadTable(
            spark, f"{output}/versions", schema, latest_versions
        )

    def start(
        self, envelopes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream with the `oai_envelopes` schema."""
        return for_each_batch(
            extract_oai_records(envelopes), self._send_changes, self.output, interval
        )

    def _send_changes(self, records: DataFrame, batch_id: int) -> None:
        body = F.when(~F.col("deleted"), F.to_json(dc_map("elements"))).alias("body")
        parsed = extract_record_versions(records).select(
            "id", *VERSION_ORDER, body, QUARANTINE
        )
        version = F.struct(*VERSION_ORDER)
        with cached(parsed):
            accepted = filter_accepted(parsed)
            # For a small batch, the lookup scans the stored versions without shuffling them.
            ids = measure_materialized(accepted.select("id")).distinct()
            sent_versions = lookup(
                self.versions.read(), ids, ["id"], "left_semi", unique_keys=True
            )
            changes = (
                latest_versions(accepted)
                .join(sent_versions.select("id", version.alias("sent")), "id", "left")
                .filter(F.isnull("sent") | (version > F.col("sent")))
            )
            # Write the bulk files first so retries are idempotent: either the files exist and are
            # skipped, or the stored versions are unchanged and produce the same output.
            with cached(changes):
                self.bulk.send(
                    json_to_actions(changes, "body", "id"),
                    batch_id,
                    filter_quarantined(parsed),
                )
                self.versions.merge(changes.drop("body", "sent"), batch_id)
        self._deliver(batch_id)

    def _deliver(self, batch_id: int) -> None:
        if isinstance(self.cluster, SearchCluster):
            self.delivery.post(batch_id, self.cluster)
        elif self.cluster is not None:
            sent_versions = read_stage(
                self.bulk.spark, self.versions.batch_path(batch_id)
            )
            ids = sent_versions.select("envelope_id", F.col("id").alias("doc_id"))
            self.delivery.record(batch_id, self.cluster.join(ids, "envelope_id"))

    def _with_envelope_ids(self, df: DataFrame) -> DataFrame:
        envelope_ids = self.versions.read().select(
            F.col("id").alias("doc_id"), "envelope_id"
        )
        return df.join(envelope_ids, "doc_id")

    def read(self) -> DataFrame:
        """Return the latest action for each document: (doc_id, action, envelope_id, body)."""
        latest_actions = self._with_envelope_ids(self.bulk.last_actions())
        return latest_actions.select("doc_id", "action", "envelope_id", "body")

    def last_receipts(self) -> DataFrame:
        """Return each document's latest delivery receipt, with that version's `envelope_id`."""
        latest_receipts = latest_per_key(
            self.delivery.receipts(), ["doc_id"], ["sending"]
        )
        return self._with_envelope_ids(latest_receipts).select(
            "doc_id", "action", "envelope_id", "outcome", "status", "attempts", "error"
        )


def _merge_daily_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("set_id", "day").agg(
        F.sum("records").alias("records"),
        F.sum("errors").alias("errors"),
        F.max("last_at").alias("last_at"),
    )


class HarvestProgress:
    """Maintains record and error counts per set and UTC day.

    Duplicates can arrive months after the original, so the deduplication state retains every
    envelope id. The state is stored on disk in `state_partitions` partitions.
    """

    def __init__(
        self, spark: SparkSession, output: str, state_partitions: int | None = None
    ):
        self.output = output
        self.state_partitions = state_partitions
        schema = (
            "set_id string, day date, records bigint, errors bigint, last_at timestamp"
        )
        self.counts = MergeOnReadTable(
            spark, f"{output}/counts", schema, _merge_daily_totals
        )

    def start(
        self, envelopes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream with the `oai_envelopes` schema."""
        has_record = F.isnotnull("oai_record")
        has_error = F.isnotnull("oai_error")
        set_id = F.when(has_record, F.col("oai_record.set_id")).otherwise(
            F.col("oai_error.set_id")
        )
        epoch_days = F.floor(F.unix_seconds("harvested_at") / _SECONDS_PER_DAY).cast(
            "int"
        )
        events = envelopes.filter(has_record | has_error).select(
            "envelope_id",
            set_id.alias("set_id"),
            F.date_from_unix_date(epoch_days).alias("day"),
            has_record.cast("bigint").alias("records"),
            has_error.cast("bigint").alias("errors"),
            F.col("harvested_at").alias("last_at"),
        )
        with state_on_disk(envelopes.sparkSession, self.state_partitions):
            return for_each_batch(
                deduplicate_envelopes(events), self._add_counts, self.output, interval
            )

    def _add_counts(self, events: DataFrame, batch_id: int) -> None:
        if not self.counts.merge(_merge_daily_totals(events), batch_id):
            # A retried batch must still be consumed so that its ids reach the state store.
            events.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        """Return the running counts: (set_id, day, records, errors, last_at)."""
        return self.counts.read()


def stream_harvest_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index new and changed records and remove deleted ones as envelopes arrive."""
    indexer = HarvestIndexer(spark, new_scratch_path(spark, "harvest-index"))
    indexer.start(replay(spark, data_dir, "oai_envelopes")).awaitTermination()
    return indexer.read().select(
        "doc_id", "action", "envelope_id", *json_to_field_arrays("body")
    )


def stream_harvest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index envelopes against recorded cluster responses and return each delivery outcome."""
    replies = read_table(spark, data_dir, "index_replies")
    with replies_by(replies, "envelope_id") as reply_log:
        indexer = HarvestIndexer(
            spark, new_scratch_path(spark, "harvest-delivery"), cluster=reply_log
        )
        indexer.start(replay(spark, data_dir, "oai_envelopes")).awaitTermination()
    return indexer.last_receipts()


def stream_harvest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and errors per set and day as envelopes arrive."""
    progress = HarvestProgress(spark, new_scratch_path(spark, "harvest-progress"))
    progress.start(replay(spark, data_dir, "oai_envelopes")).awaitTermination()
    return progress.read()
