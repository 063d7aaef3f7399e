"""Harvest jobs: provider to Parquet, Parquet to search index, and provider directly to index."""

import logging
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.oai import (
    DC_ELEMENTS,
    PARSED_RECORDS,
    RECORD_DOCUMENTS,
    ContentExtractor,
    dc_columns,
    dc_map,
)
from shelfwork.operators.rows import cluster_by_column
from shelfwork.plans.harvest.envelopes import extract_dc, extract_oai_records
from shelfwork.plans.harvest.pages import (
    UNFINISHED_STATES,
    build_chain_envelopes,
    extract_chain_records,
    build_harvest_report,
    extract_listed_sets,
    build_page_chain,
    parse_pages,
)
from shelfwork.scratch import new_scratch_path, materialize_with_metrics
from shelfwork.sinks.bulk import BulkFolder, maps_to_actions, rows_to_actions
from shelfwork.sinks.stages import (
    QUARANTINE,
    AppendOnlyTable,
    JobFolder,
    list_committed_dirs,
    read_stage,
    write_stage,
)
from shelfwork.sources.oai import OaiProvider, harvest_oai
from shelfwork.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)

# Default index targets (index/type) for staged and directly indexed records.
STAGED_TARGET = "cdm/resource"
DIRECT_TARGET = "cdm/records"

_PAGE_SCHEMA = (
    "harvest_id bigint, page_no int, response_id bigint, records bigint, next_token string, "
    "list_size string, error_code string"
)
_RECORD_SCHEMA = "harvest_id bigint, page_no int, record_no int, set_id string, oai_identifier string"


class _HarvestStages:
    """The `parsed` responses from a provider or saved log, and their reachable `pages`.

    Each run that finds new pages, such as a resumed run, appends them as a new part and writes a
    new `report`. Jobs write their output part by part, so each page is processed exactly once.
    """

    def __init__(
        self,
        source: OaiProvider | DataFrame,
        job: JobFolder,
        extractor: ContentExtractor,
    ):
        is_live = isinstance(source, OaiProvider)
        responses = (
            harvest_oai(job.spark, source, job / "responses") if is_live else source
        )
        self.parsed = parse_pages(responses, extractor)
        self.pages = AppendOnlyTable(job.spark, job / "pages", _PAGE_SCHEMA)

        chain = build_page_chain(self.parsed)
        if self.pages.parts():
            new_pages = chain.join(
                self.pages.read(), ["harvest_id", "page_no"], "left_anti"
            )
            if (materialized := materialize_with_metrics(new_pages)).rows:
                self.pages.append(materialized.table)
        else:
            self.pages.append(chain)

        report_name = f"report/part={max(self.pages.parts()):09d}"
        report = job.stage(
            report_name, lambda: build_harvest_report(responses, self.pages.read())
        )
        if unfinished_count := report.filter(
            F.col("state").isin(*UNFINISHED_STATES)
        ).count():
            log.warning(
                "%d harvests failed or did not finish; see %s",
                unfinished_count,
                job / report_name,
            )

    def parts_beyond(
        self, processed_parts: Collection[int]
    ) -> Iterator[tuple[int, DataFrame]]:
        return (
            (n, self.pages.read(n))
            for n in self.pages.parts()
            if n not in processed_parts
        )


def read_report(job: JobFolder) -> DataFrame:
    """Read a harvest job's latest report, as produced by `build_harvest_report`."""
    return read_stage(
        job.spark, job / f"report/{list_committed_dirs(job.spark, job / 'report')[-1]}"
    )


def _set_partition_value(set_id: Column) -> Column:
    """Return the set id, or its hash if the id is empty, too long or otherwise not path-safe."""
    return F.when(set_id.rlike(r"\A[a-zA-Z0-9][ -~]{0,79}\z"), set_id).otherwise(
        F.sha1(set_id)
    )


def stage_harvest(
    source: OaiProvider | DataFrame,
    job: JobFolder,
    elements: Sequence[str] = DC_ELEMENTS,
) -> DataFrame:
    """Write `records` from a provider or saved responses, partitioned by set."""
    schema = ", ".join([_RECORD_SCHEMA, *(f"`{name}` string" for name in elements)])
    records = AppendOnlyTable(job.spark, job / "records", schema, partition_by=["set"])
    harvest = _HarvestStages(source, job, PARSED_RECORDS)
    for part, pages in harvest.parts_beyond(records.parts()):
        wide_records = extract_chain_records(harvest.parsed, pages).select(
            "harvest_id",
            "page_no",
            "record_no",
            "set_id",
            F.col("identifier").alias("oai_identifier"),
            *dc_columns("elements", elements),
            _set_partition_value(F.col("set_id")).alias("set"),
        )
        records.append(cluster_by_column(wide_records, "set"), part)
    return records.read()


def stage_sets(source: OaiProvider | DataFrame, job: JobFolder) -> DataFrame:
    """Stage the output of `extract_listed_sets` for a provider or saved ListSets responses."""

    def load_sets() -> DataFrame:
        if isinstance(source, OaiProvider):
            return extract_listed_sets(
                harvest_oai(job.spark, source.set_list(), job / "set-responses")
            )
        return extract_listed_sets(source)

    return job.stage("sets", load_sets)


def stage_envelopes(
    source: OaiProvider | DataFrame, job: JobFolder, first_id: int = 1
) -> DataFrame:
    """Write `envelopes` from a provider or saved responses, for merging or streaming.

    For a live provider, also fetch its `sets` to populate the set names in the envelopes.
    """
    envelopes = AppendOnlyTable(job.spark, job / "envelopes", SCHEMAS["oai_envelopes"])
    sets = stage_sets(source, job) if isinstance(source, OaiProvider) else None
    harvest = _HarvestStages(source, job, RECORD_DOCUMENTS)
    for part, pages in harvest.parts_beyond(envelopes.parts()):
        next_id = first_id + envelopes.read().count()
        envelopes.append(
            build_chain_envelopes(harvest.parsed, pages, next_id, sets), part
        )
    return envelopes.read()


def index_harvest(
    source: OaiProvider | DataFrame, job: JobFolder, target: str = DIRECT_TARGET
) -> BulkFolder:
    """Harvest directly into `bulk` files; each document contains only its record's elements."""
    bulk = BulkFolder(job.spark, job / "bulk", target)
    harvest = _HarvestStages(source, job, PARSED_RECORDS)
    for part, pages in harvest.parts_beyond(bulk.sendings()):
        bulk.send(
            maps_to_actions(
                extract_chain_records(harvest.parsed, pages), dc_map("elements")
            ),
            part,
        )
    return bulk


def index_stage(stage_path: str, bulk: BulkFolder, id_col: str | None = None) -> int:
    """Append every row of a Parquet stage to the bulk files and return the batch number."""
    return bulk.send(rows_to_actions(read_stage(bulk.spark, stage_path), id_col))


def json_to_field_arrays(
    body: Column | str, without: Sequence[str] = ()
) -> list[Column]:
    """Convert a flat JSON document to `field_names` and `field_values` arrays, sorted by name."""
    fields = F.map_entries(F.from_json(body, "map<string,string>"))
    included = F.sort_array(
        F.filter(fields, lambda field: ~field["key"].isin(list(without)))
    )
    return [
        included["key"].alias("field_names"),
        included["value"].alias("field_values"),
    ]


def harvest_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten harvested records into Dublin Core columns and write Parquet partitioned by set."""
    responses = read_table(spark, data_dir, "oai_responses")
    return stage_harvest(
        responses, JobFolder(spark, new_scratch_path(spark, "harvest"))
    )


def harvest_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest directly into a search index and return the indexed documents."""
    responses = read_table(spark, data_dir, "oai_responses")
    bulk = index_harvest(
        responses, JobFolder(spark, new_scratch_path(spark, "harvest"))
    )
    return bulk.actions().select("target", *json_to_field_arrays("body"))


def stage_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered records, append them to a search index, and return its documents."""
    scratch_dir = new_scratch_path(spark, "staged-index")
    records = extract_dc(
        extract_oai_records(read_table(spark, data_dir, "oai_envelopes"))
    )
    staged = records.select("envelope_id", *dc_columns("elements"), QUARANTINE)
    write_stage(staged, f"{scratch_dir}/stage")
    bulk = BulkFolder(spark, f"{scratch_dir}/bulk", STAGED_TARGET)
    index_stage(f"{scratch_dir}/stage", bulk)
    return bulk.actions().select(
        "target",
        F.get_json_object("body", "$.envelope_id").cast("bigint").alias("envelope_id"),
        *json_to_field_arrays("body", without=["envelope_id"]),
    )
