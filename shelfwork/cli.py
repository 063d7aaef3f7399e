"""Command-line interface with one subcommand per job."""

import argparse
import functools
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfwork.functions.oai import DC_ELEMENTS
from shelfwork.operators.topic_model import TopicModel, TopicSettings
from shelfwork.plans.catalog.load import audit_folder, load_catalog, preview
from shelfwork.plans.catalog.terms import tokenize_bibs
from shelfwork.plans.catalog.topics import (
    CATALOG_TARGET,
    CATALOG_TOPICS,
    index_marcxml,
    index_with_topics,
)
from shelfwork.plans.catalog.versions import CatalogStore
from shelfwork.plans.guides.fetch import stage_page_text, stage_pages
from shelfwork.plans.guides.history import PageHistory
from shelfwork.plans.guides.text import stage_text
from shelfwork.plans.guides.topics import (
    GUIDE_TOPICS,
    fit_manifest_topics,
    fit_page_topics,
)
from shelfwork.plans.harvest.jobs import (
    DIRECT_TARGET,
    STAGED_TARGET,
    index_harvest,
    index_stage,
    stage_envelopes,
    stage_harvest,
    stage_sets,
)
from shelfwork.plans.harvest.versions import RecordStore
from shelfwork.plans.topics.shared_model import stage_refresh
from shelfwork.queries import all_queries
from shelfwork.session import build_session
from shelfwork.sinks.bulk import BulkFolder
from shelfwork.sinks.delivery import Delivery, SearchCluster
from shelfwork.sinks.stages import JobFolder, read_stage, write_stage
from shelfwork.sources.http import HttpTransport
from shelfwork.sources.manifest import read_manifest
from shelfwork.sources.marcxml import read_marcxml
from shelfwork.sources.oai import OaiProvider
from shelfwork.sources.stop_words import get_built_in_stop_words, collect_stop_words
from shelfwork.sources.web import LiveWeb
from shelfwork.streaming.catalog import (
    CatalogLoader,
    IncrementalVocabulary,
    TopicTagger,
)
from shelfwork.streaming.guides import CurrentTexts
from shelfwork.streaming.harvest import HarvestIndexer, HarvestProgress
from shelfwork.streaming.running import stream_table, await_streams

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], None]
Option = Callable[[argparse.ArgumentParser], object]
Store = RecordStore | CatalogStore | PageHistory

_COMMANDS: dict[Command, Sequence[Option]] = {}
# These options can change when a job is resumed because its stages do not depend on them.
_OVERRIDABLE_ON_RESUME = "conf connections headers nodes output require_index resume timeout without_types".split()


def _register_command(*options: Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, with its docstring as the help text."""

    def register(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return register


def _option(name: str, description: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


def _path_option(name: str, description: str) -> Option:
    return _option(name, description, required=True, metavar="PATH")


def _target_option(default: str) -> Option:
    return _option(
        "--target", "index or index/type (default: %(default)s)", default=default
    )


def _provider_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--endpoint", help="base URL of a live OAI-PMH provider")
    source_group.add_argument(
        "--responses", metavar="PATH", help="saved responses to use instead"
    )
    parser.add_argument(
        "--sets", nargs="+", help="sets to harvest (default: everything)"
    )
    parser.add_argument("--metadata-prefix", default="oai_dc")


def _stop_word_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--stop-terms", metavar="PATH", help="table to replace the built-in lists"
    )
    parser.add_argument(
        "--stop-words", nargs="+", default=[], help="further stop words"
    )


def _topic_options(parser: argparse.ArgumentParser) -> None:
    _stop_word_options(parser)
    for name in (
        "topics",
        "iterations",
        "slices",
        "vocabulary-size",
        "min-documents",
        "seed",
    ):
        parser.add_argument(f"--{name}", type=int)


def _cluster_options(parser: argparse.ArgumentParser, required: bool = False) -> None:
    add_arg = parser.add_argument_group("posting to a search cluster").add_argument
    add_arg("--nodes", nargs="+", required=required, help="base URLs of the cluster")
    add_arg("--connections", type=int, default=32, help="requests in flight at once")
    add_arg("--timeout", type=float, default=120.0, help="seconds allowed per request")
    add_arg(
        "--headers",
        type=Path,
        help="JSON file of request headers, such as Authorization",
    )
    add_arg(
        "--require-index",
        help="stop unless this index exists, rather than let it be created",
    )
    add_arg(
        "--without-types",
        action="store_true",
        help="for servers that have no mapping types",
    )


def _manifest_options(parser: argparse.ArgumentParser) -> None:
    add_arg = parser.add_argument
    add_arg(
        "--manifest",
        metavar="PATH",
        required=True,
        help="JSON Lines that list the pages",
    )
    add_arg("--responses", metavar="PATH", help="recorded web responses to use")
    add_arg("--timeout", type=float, default=30.0, help="seconds allowed per request")


def _merge_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--store", metavar="PATH", required=True, help="folder of the stored table"
    )
    parser.add_argument(
        "--batch", required=True, help="name of this batch; a name is merged once"
    )
    parser.add_argument(
        "--export", metavar="PATH", help="also write the table as plain Parquet"
    )


_OUTPUT_OPTION = _path_option("--output", "folder to write; an existing one is refused")
_RESUME_OPTION = _option(
    "--resume", "go on in the output of a stopped run", action="store_true"
)
_EXTRA_COLUMNS_OPTION = _option(
    "--extra-columns", "keep all further manifest keys", action="store_true"
)
_STREAM_OUTPUT_OPTION = _path_option(
    "--output", "folder for the results and the stream's progress"
)
_TRIGGER_INTERVAL_OPTION = _option(
    "--every", "keep running and look for input this often, such as '5 minutes'"
)


def _get_harvest_source(spark: SparkSession, args: Args) -> OaiProvider | DataFrame:
    if args.endpoint:
        sets = args.sets or [None]
        return OaiProvider(args.endpoint, sets, args.metadata_prefix, HttpTransport())
    responses = read_stage(spark, args.responses)
    return (
        responses.filter(responses["set_id"].isin(args.sets))
        if args.sets
        else responses
    )


def _get_web_source(spark: SparkSession, args: Args) -> LiveWeb | DataFrame:
    if args.responses:
        return read_stage(spark, args.responses)
    return LiveWeb(HttpTransport(args.timeout))


def _build_search_cluster(args: Args) -> SearchCluster | None:
    if not args.nodes:
        return None
    headers = json.loads(args.headers.read_text()) if args.headers else {}
    cluster = SearchCluster(
        tuple(args.nodes),
        HttpTransport(args.timeout, headers),
        connections=args.connections,
        mapping_types=not args.without_types,
    )
    if args.require_index and not cluster.has_index(args.require_index):
        raise SystemExit(f"shelfwork: the index {args.require_index} does not exist")
    return cluster


def _post_bulk_requests(
    bulk: BulkFolder, cluster: SearchCluster | None, output: str
) -> None:
    if cluster is not None:
        Delivery(bulk, output).post_all(cluster)


def _load_stop_words(spark: SparkSession, args: Args, list_name: str) -> frozenset[str]:
    extra_words = {word.lower() for word in args.stop_words}
    if args.stop_terms:
        return (
            collect_stop_words(read_stage(spark, args.stop_terms), list_name)
            | extra_words
        )
    return get_built_in_stop_words(list_name) | extra_words


def _build_topic_settings(args: Args, defaults: TopicSettings) -> TopicSettings:
    overrides = {name: getattr(args, name, None) for name in vars(defaults)}
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _job(spark: SparkSession, args: Args) -> JobFolder:
    job_args = {
        name: value
        for name, value in vars(args).items()
        if name not in _OVERRIDABLE_ON_RESUME
    }
    description = json.dumps(job_args | {"run": args.run.__name__}, sort_keys=True)
    return JobFolder(spark, args.output, args.resume, description)


@_register_command(
    _provider_options,
    _OUTPUT_OPTION,
    _RESUME_OPTION,
    _option("--elements", "elements to keep beside the fifteen", nargs="+", default=[]),
)
def harvest(spark: SparkSession, args: Args) -> None:
    """Harvest OAI-PMH sets into Dublin Core columns and write Parquet partitioned by set."""
    stage_harvest(
        _get_harvest_source(spark, args),
        _job(spark, args),
        [*DC_ELEMENTS, *args.elements],
    )


@_register_command(
    _provider_options,
    _OUTPUT_OPTION,
    _RESUME_OPTION,
    _target_option(DIRECT_TARGET),
    _cluster_options,
)
def harvest_to_index(spark: SparkSession, args: Args) -> None:
    """Harvest OAI-PMH sets directly into bulk files, and post them if --nodes is set."""
    source = _get_harvest_source(spark, args)
    cluster = _build_search_cluster(args)
    _post_bulk_requests(
        index_harvest(source, _job(spark, args), args.target), cluster, args.output
    )


@_register_command(_provider_options, _OUTPUT_OPTION, _RESUME_OPTION)
def harvest_sets(spark: SparkSession, args: Args) -> None:
    """Harvest the list of a provider's sets, and store them with their names."""
    stage_sets(_get_harvest_source(spark, args), _job(spark, args))


@_register_command(
    _provider_options,
    _OUTPUT_OPTION,
    _RESUME_OPTION,
    _option(
        "--first-id", "first envelope id, above all earlier ones", type=int, default=1
    ),
)
def harvest_envelopes(spark: SparkSession, args: Args) -> None:
    """Harvest OAI-PMH sets into envelopes for merge-harvest and follow-harvest."""
    stage_envelopes(_get_harvest_source(spark, args), _job(spark, args), args.first_id)


@_register_command(
    _manifest_options, _EXTRA_COLUMNS_OPTION, _OUTPUT_OPTION, _RESUME_OPTION
)
def fetch_guides(spark: SparkSession, args: Args) -> None:
    """Fetch and store the pages listed in a manifest, including failed fetches."""
    manifest = read_manifest(spark, args.manifest, args.extra_columns)
    stage_pages(manifest, _get_web_source(spark, args), _job(spark, args))


@_register_command(_manifest_options, _OUTPUT_OPTION, _RESUME_OPTION)
def manifest_text(spark: SparkSession, args: Args) -> None:
    """Run fetch-guides and guide-text as one job, with a column for every key of the manifest."""
    manifest = read_manifest(spark, args.manifest, extra_columns=True)
    stage_page_text(manifest, _get_web_source(spark, args), _job(spark, args))


@_register_command(_path_option("--input", "stored pages"), _OUTPUT_OPTION)
def guide_text(spark: SparkSession, args: Args) -> None:
    """Extract weighted text from stored pages."""
    stage_text(read_stage(spark, args.input), args.output)


@_register_command(
    _path_option("--input", "stored text"),
    _topic_options,
    _OUTPUT_OPTION,
    _RESUME_OPTION,
)
def guide_topics(spark: SparkSession, args: Args) -> None:
    """Fit a topic model on stored page text and infer each page's topic mixture."""
    texts = read_stage(spark, args.input)
    stop_words = _load_stop_words(spark, args, "guides")
    fit_page_topics(
        texts, stop_words, _job(spark, args), _build_topic_settings(args, GUIDE_TOPICS)
    )


@_register_command(
    _manifest_options,
    _EXTRA_COLUMNS_OPTION,
    _topic_options,
    _OUTPUT_OPTION,
    _RESUME_OPTION,
)
def guides(spark: SparkSession, args: Args) -> None:
    """Run fetch-guides, guide-text and guide-topics as one job."""
    fit_manifest_topics(
        read_manifest(spark, args.manifest, args.extra_columns),
        _get_web_source(spark, args),
        _load_stop_words(spark, args, "guides"),
        _job(spark, args),
        _build_topic_settings(args, GUIDE_TOPICS),
    )


@_register_command(_path_option("--input", "folder of MARCXML files"), _OUTPUT_OPTION)
def audit_marc(spark: SparkSession, args: Args) -> None:
    """Report the number of loadable records in each file of a directory."""
    write_stage(audit_folder(spark, args.input), args.output)


@_register_command(
    _path_option("--input", "folder of MARCXML files"),
    _OUTPUT_OPTION,
    _option("--append", "add to an existing table", action="store_true"),
)
def load_marc(spark: SparkSession, args: Args) -> None:
    """Load a directory of MARCXML exports into a bibliographic table."""
    load_catalog(spark, args.input, args.output, args.append)


@_register_command(
    _path_option("--input", "bibliographic table"),
    _topic_options,
    _target_option(CATALOG_TARGET),
    _cluster_options,
    _OUTPUT_OPTION,
    _RESUME_OPTION,
)
def catalog_topics(spark: SparkSession, args: Args) -> None:
    """Fit a topic model on a bibliographic table and write topic-tagged bulk files."""
    bibs = read_stage(spark, args.input)
    stop_words = _load_stop_words(spark, args, "catalog")
    settings = _build_topic_settings(args, CATALOG_TOPICS)
    cluster = _build_search_cluster(args)
    bulk = index_with_topics(bibs, stop_words, _job(spark, args), args.target, settings)
    _post_bulk_requests(bulk, cluster, args.output)


@_register_command(
    _path_option("--input", "folder of MARCXML files"),
    _topic_options,
    _target_option(CATALOG_TARGET),
    _cluster_options,
    _OUTPUT_OPTION,
    _RESUME_OPTION,
)
def catalog(spark: SparkSession, args: Args) -> None:
    """Run load-marc and catalog-topics as one job."""
    records = read_marcxml(spark, args.input)
    stop_words = _load_stop_words(spark, args, "catalog")
    settings = _build_topic_settings(args, CATALOG_TOPICS)
    cluster = _build_search_cluster(args)
    bulk = index_marcxml(records, stop_words, _job(spark, args), args.target, settings)
    _post_bulk_requests(bulk, cluster, args.output)


@_register_command(
    _path_option("--input", "bibliographic table of new records"),
    _path_option("--model", "stored model"),
    _stop_word_options,
    _OUTPUT_OPTION,
    _RESUME_OPTION,
)
def refresh_model(spark: SparkSession, args: Args) -> None:
    """Update a stored model with new records and report each topic's drift."""
    bibs = tokenize_bibs(
        read_stage(spark, args.input), _load_stop_words(spark, args, "catalog")
    )
    stage_refresh(
        bibs, TopicModel.from_table(read_stage(spark, args.model)), _job(spark, args)
    )


@_register_command(
    _path_option("--input", "any Parquet stage"),
    _path_option("--bulk", "folder of bulk files to add a sending to"),
    _target_option(STAGED_TARGET),
    _option(
        "--id-column", "column with document ids, so that a rerun replaces documents"
    ),
    _cluster_options,
)
def index(spark: SparkSession, args: Args) -> None:
    """Write a stage to bulk files, one document per row, and post them if --nodes is set."""
    bulk = BulkFolder(spark, args.bulk, args.target)
    cluster = _build_search_cluster(args)
    batch = index_stage(args.input, bulk, args.id_column)
    if cluster is not None:
        Delivery(bulk, f"{args.bulk}/delivery").post(batch, cluster)


@_register_command(
    _path_option("--bulk", "folder of bulk files"),
    functools.partial(_cluster_options, required=True),
    _OUTPUT_OPTION,
    _RESUME_OPTION,
)
def post(spark: SparkSession, args: Args) -> None:
    """Post bulk files to a search cluster and record each document's indexing result."""
    _post_bulk_requests(
        BulkFolder(spark, args.bulk),
        _build_search_cluster(args),
        _job(spark, args).path,
    )


def _merge_into_store(spark: SparkSession, args: Args, store: Store) -> None:
    store.merge(read_stage(spark, args.input), args.batch)
    if args.export:
        write_stage(store.read(), args.export)


@_register_command(_path_option("--input", "envelopes"), _merge_options)
def merge_harvest(spark: SparkSession, args: Args) -> None:
    """Merge a harvest into the table of current records."""
    _merge_into_store(spark, args, RecordStore(spark, args.store))


@_register_command(_path_option("--input", "exported records"), _merge_options)
def merge_catalog(spark: SparkSession, args: Args) -> None:
    """Merge a catalog export into the current bibliographic table."""
    _merge_into_store(spark, args, CatalogStore(spark, args.store))


@_register_command(_path_option("--input", "fetched guide pages"), _merge_options)
def merge_crawl(spark: SparkSession, args: Args) -> None:
    """Merge a crawl into the page text history table."""
    _merge_into_store(spark, args, PageHistory(spark, args.store))


@_register_command(
    _path_option("--input", "folder of envelopes"),
    _target_option(DIRECT_TARGET),
    _cluster_options,
    _STREAM_OUTPUT_OPTION,
    _TRIGGER_INTERVAL_OPTION,
)
def follow_harvest(spark: SparkSession, args: Args) -> None:
    """Update an index and daily counts from a stream of envelopes."""
    envelopes = stream_table(spark, args.input, "oai_envelopes")
    indexer = HarvestIndexer(
        spark, f"{args.output}/index", args.target, _build_search_cluster(args)
    )
    progress = HarvestProgress(spark, f"{args.output}/daily")
    await_streams(
        indexer.start(envelopes, args.every), progress.start(envelopes, args.every)
    )


@_register_command(
    _path_option("--input", "folder of fetched guide pages"),
    _STREAM_OUTPUT_OPTION,
    _TRIGGER_INTERVAL_OPTION,
)
def follow_crawl(spark: SparkSession, args: Args) -> None:
    """Maintain each page's latest text from a stream of fetched pages."""
    pages = stream_table(spark, args.input, "guide_pages")
    await_streams(CurrentTexts(spark, args.output).start(pages, args.every))


@_register_command(
    _path_option("--input", "folder of MARCXML files"),
    _STREAM_OUTPUT_OPTION,
    _TRIGGER_INTERVAL_OPTION,
)
def follow_deliveries(spark: SparkSession, args: Args) -> None:
    """Incrementally load MARCXML exports from a landing directory."""
    await_streams(CatalogLoader(spark, args.output).follow(args.input, args.every))


@_register_command(
    _path_option("--input", "folder of loaded records"),
    _path_option("--model", "stored model"),
    _stop_word_options,
    _target_option(CATALOG_TARGET),
    _cluster_options,
    _STREAM_OUTPUT_OPTION,
    _TRIGGER_INTERVAL_OPTION,
)
def follow_catalog(spark: SparkSession, args: Args) -> None:
    """Tag and index a stream of records, and update the vocabulary incrementally."""
    bibs = stream_table(spark, args.input, "stored_bibs")
    model = TopicModel.from_table(read_stage(spark, args.model))
    stop_words = _load_stop_words(spark, args, "catalog")
    cluster = _build_search_cluster(args)
    tagger = TopicTagger(
        spark, f"{args.output}/index", model, stop_words, args.target, cluster
    )
    vocabulary = IncrementalVocabulary(spark, f"{args.output}/vocabulary", stop_words)
    await_streams(tagger.start(bibs, args.every), vocabulary.start(bibs, args.every))


@_register_command(_path_option("--input", "any Parquet stage"))
def show(spark: SparkSession, args: Args) -> None:
    """Print a stage's schema, a ten-row preview and its row count."""
    df = read_stage(spark, args.input)
    df.printSchema()
    preview(df).show()


def _query_name(parser: argparse.ArgumentParser) -> None:
    summaries = (
        f"  {n}: {inspect.getdoc(q).splitlines()[0]}" for n, q in all_queries().items()
    )
    parser.epilog = "\n".join(["queries:", *summaries])
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.add_argument("name", choices=all_queries(), metavar="NAME")


@_register_command(
    _query_name, _path_option("--tables", "folder of input tables"), _OUTPUT_OPTION
)
def query(spark: SparkSession, args: Args) -> None:
    """Run a built-in query and write its result."""
    write_stage(all_queries()[args.name](spark, args.tables), args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="shelfwork")
    parser.add_argument("--conf", action="append", default=[], metavar="SETTING=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfwork").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    try:
        args.run(
            build_session(f"shelfwork {args.run.__name__}", settings=spark_conf), args
        )
    except (FileExistsError, FileNotFoundError, AnalysisException) as error:
        raise SystemExit(f"shelfwork: {error}") from error
