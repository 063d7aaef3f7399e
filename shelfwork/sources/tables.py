"""Input tables for the built-in queries, each stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Logged OAI-PMH ListRecords responses, one row per request.
    "oai_responses": (
        "response_id bigint, harvest_id bigint, endpoint string, set_id string, "
        "request_token string, requested_at timestamp, status int, body string"
    ),
    # Harvester output, one row per record, set or error. May contain duplicates.
    "oai_envelopes": (
        "envelope_id bigint, harvested_at timestamp, "
        "oai_record struct<id:string,set_id:string,document:string>, "
        "oai_set struct<id:string,name:string>, "
        "oai_error struct<set_id:string,code:string,message:string>"
    ),
    # Raw lines of a JSON Lines manifest of guide pages to fetch.
    "manifest_lines": "line_id bigint, json_text string",
    # HTTP response log, one row per GET attempt. May contain duplicates.
    "web_responses": (
        "request_id bigint, url string, requested_at timestamp, status int, redirect_to string, "
        "failure string, elapsed_ms int, body string"
    ),
    # Crawled guide pages, one row per fetch.
    "guide_pages": (
        "fetch_id bigint, guide_id bigint, guide_name string, page_id bigint, page_name string, "
        "url string, site string, owner_unit string, fetched_at timestamp, content string"
    ),
    # MARCXML exports from a landing directory, one row per file.
    "marc_files": "file_path string, library_code string, delivered_at timestamp, content binary",
    # Union catalog feed, one row per exported record.
    "marc_records": "entry_id bigint, library_code string, exported_at timestamp, marcxml string",
    # Full records from previous loads, stored as MARC-in-JSON.
    "marc_json": "json_id bigint, id string, loaded_at timestamp, marc string",
    # Title, subject and note arrays from previous loads.
    "stored_bibs": (
        "bib_id bigint, id string, library_code string, loaded_at timestamp, "
        "titles array<string>, subjects array<string>, notes array<string>"
    ),
    # Topic mixtures under the shared model, submitted for records whose text is stored externally.
    "received_mixtures": (
        "mixture_id bigint, id string, library_code string, pub_year int, mixture array<double>"
    ),
    # Topic model shared across libraries, one row per term.
    "saved_model": "term_id bigint, term string, weights array<double>",
    # Named stop word lists.
    "stop_terms": "list_name string, term string",
    # Search cluster responses, one row per document and attempt. May contain duplicates.
    "index_replies": (
        "reply_id bigint, bib_id bigint, envelope_id bigint, replied_at timestamp, "
        "request_status int, item_status int, error string"
    ),
    # Plain-text documents.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Generic web pages.
    "pages": "page_id bigint, url string, html string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
