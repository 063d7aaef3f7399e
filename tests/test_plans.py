"""Test the physical plan properties that the jobs rely on for large tables."""

import re

import pytest
from pyspark.sql import functions as F

from shelfwork.operators.ranking import latest_per_key, top_per_group
from shelfwork.queries import all_queries
from shelfwork.sources.tables import read_table
from shelfwork.sources.web import fetch_urls
from tests.odd_tables import ROW_BUILDERS
from tests.support import shuffled_columns, write_table


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """Write each table with one file per core to mimic the layout of large tables."""
    data_dir = tmp_path_factory.mktemp("many-files")
    num_files = spark.sparkContext.defaultParallelism
    for name, build_rows in ROW_BUILDERS.items():
        for i in range(num_files):
            write_table(
                data_dir / f"{name}.parquet/{i}.parquet",
                name,
                build_rows()[i::num_files],
            )
    return str(data_dir)


def nodes(plan, node_type):
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "python_passes"),
    [
        ("catalog_term_counts", 0),
        ("catalog_tokens", 0),
        ("guide_html_fields", 1),
        ("marc_from_json", 0),
        ("marc_notes_extended", 1),
        ("marc_subfields", 1),
        ("marc_text_fields", 1),
        ("marc_to_json", 1),
        ("topic_inference", 1),
        ("topic_tags", 0),
        ("web_page_text", 1),
    ],
)
def test_row_wise_queries_do_not_shuffle(
    spark, many_files, plan_of, name, python_passes
):
    plan = plan_of(all_queries()[name](spark, many_files))
    assert nodes(plan, "Exchange") == nodes(plan, "BatchEvalPython") == 0
    assert nodes(plan, "ArrowEvalPython") == python_passes


@pytest.mark.parametrize(
    "name",
    [
        "approx_record_lengths",
        "catalog_vocabulary",
        "guide_vocabulary",
        "multilingual_vocabulary",
    ],
)
def test_text_is_tokenized_once(spark, many_files, plan_of, name):
    assert (
        plan_of(all_queries()[name](spark, many_files)).count("regexp_extract_all") == 1
    )


@pytest.mark.parametrize(
    "name", ["fetch_host_report", "oai_error_report", "oai_set_directory"]
)
def test_reports_prune_document_and_body_columns(spark, many_files, plan_of, name):
    schemas = re.findall(
        "ReadSchema: .*", plan_of(all_queries()[name](spark, many_files))
    )
    assert schemas and not re.search("document|body", " ".join(schemas))


def test_skewed_keys_are_reduced_before_shuffle(spark, plan_of):
    df = spark.range(0, 100_000, 1, 2).withColumn("key", F.col("id") % 2)
    assert "partial_max_by" in plan_of(latest_per_key(df, ["key"], ["id"]))
    assert "1000, Partial" in plan_of(top_per_group(df, ["key"], ["id"], 1000))


@pytest.fixture
def all_plans(spark, many_files, plans_so_far):
    return lambda name: plans_so_far(all_queries()[name](spark, many_files))


@pytest.mark.parametrize(
    "name", ["harvest_envelopes", "harvest_to_index", "harvest_to_stage"]
)
def test_pages_are_parsed_once_without_shuffling_bodies(as_if_large, all_plans, name):
    plans = all_plans(name)
    assert plans.count("parse_batch(body") == 1
    assert "response_id" in shuffled_columns(plans) and "body" not in shuffled_columns(
        plans
    )


@pytest.mark.parametrize("name", ["harvest_envelopes", "harvest_to_index"])
def test_records_are_not_shuffled_when_chain_is_broadcast(all_plans, name):
    assert not {"contents", "document"} & set(shuffled_columns(all_plans(name)))


@pytest.mark.parametrize(
    "name", ["dc_all_values", "dc_element_profile", "dc_field_changes"]
)
def test_deduplication_runs_after_parsing(as_if_large, all_plans, name):
    columns = shuffled_columns(all_plans(name))
    assert "envelope_id" in columns and not {"document", "oai_record"} & set(columns)


def test_only_successful_response_bodies_are_shuffled_and_only_once(
    spark, many_files, plan_of
):
    urls_df = spark.range(1000).selectExpr("string(id) AS url")
    plan = plan_of(fetch_urls(urls_df, read_table(spark, many_files, "web_responses")))
    assert nodes(plan, "Exchange") == 2 and shuffled_columns(plan).count("body") == 1
    success_body_attr = re.search(
        r"status#\d+ = 200\) THEN body#\d+ END AS (body#\d+)", plan
    )[1]
    assert re.search(rf"Exchange\nInput .*{success_body_attr}", plan)


def test_catalog_load_scans_input_files_once(all_plans):
    assert len(re.findall("ReadSchema: .*content", all_plans("catalog_load"))) == 1
