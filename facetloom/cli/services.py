"""The ``facetloom serve <service>``, ``facetloom read <table>`` and ``facetloom sql <statement>`` commands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from facetloom.cli.arguments import (
    add_keyword_options,
    add_result_options,
    get_command_help,
    save_or_show,
    get_keyword_args,
    setting,
)
from facetloom.operators.policy_client import TASKS, make_http_client, make_live_policy
from facetloom.sources.geojson import read_feature_lines
from facetloom.sources.inputs import SCHEMAS, read_facet_tables, read_table
from facetloom.sources.topics import ConsoleTopic, FileTopic, KafkaTopic, Publisher
from facetloom.sources.workspace import Workspace, report_superseded_folders
from facetloom.streaming import feed_monitors, metrics
from facetloom.streaming.capture import CaptureRouter, TableMirror
from facetloom.streaming.catalog_tables import CatalogHistory, CatalogLatest
from facetloom.streaming.event_builder import EventBuilder
from facetloom.streaming.event_tables import (
    CampaignProfileTable,
    HistoryTable,
    LatestTable,
    MarketingTable,
    TableService,
)
from facetloom.streaming.service import Service, StreamSettings
from facetloom.streaming.warehouse import Warehouse
from facetloom.streaming.wide_store import FacetFeedSplitter, WideRowMerger

ServiceBuilder = Callable[[Workspace, StreamSettings, Namespace], Service]

_KAFKA_SCHEME = "kafka://"
# Logs that can be backed by Kafka because their records have a JSON key and a JSON value.
_KAFKA_LOGS = ("facet_changes", "business_events")
_TOPIC_HELP = f"a folder of Parquet files, or {_KAFKA_SCHEME}SERVERS/TOPIC[,TOPIC]"

# Services that depend only on their input log and maintain a single output.
_STANDALONE_SERVICES = {
    "engagement": (metrics.EngagementCounts, "user_activity"),
    "conversions": (metrics.ConversionMatcher, "user_activity"),
    "timezones": (metrics.TimezonePopulation, "facet_changes"),
    "schema-gate": (feed_monitors.SchemaValidator, "facet_changes"),
    "throughput": (feed_monitors.ThroughputMonitor, "facet_changes"),
    "facet-completion": (feed_monitors.FacetCompletionMonitor, "facet_changes"),
    "stale-overwrites": (feed_monitors.StaleOverwriteMonitor, "facet_changes"),
    "edit-bursts": (feed_monitors.EditSessionizer, "facet_changes"),
    "wide-rows": (WideRowMerger, "wide_updates"),
    "wide-feeds": (FacetFeedSplitter, "wide_updates"),
}
_READABLE_TABLES = {
    **{
        table.name: table
        for table in (HistoryTable, LatestTable, MarketingTable, CampaignProfileTable)
    },
    **{name: service for name, (service, _) in _STANDALONE_SERVICES.items()},
    "active-users": metrics.ActiveUserTable,
}


def add_commands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(metavar="SERVICE", required=True)

    def add_service(
        name: str, service: type[Service], log_name: str, builder: ServiceBuilder
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, **get_command_help(service))
        subparser.add_argument(
            "--source", required=True, help=f"{log_name}: {_TOPIC_HELP}"
        )
        subparser.add_argument(
            "--source-option",
            type=setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="gets the service's tables",
        )
        subparser.add_argument(
            "--once", action="store_true", help="stop when the source is worked off"
        )
        add_keyword_options(subparser, StreamSettings)
        add_keyword_options(subparser, service)
        subparser.set_defaults(
            execute=_run_service,
            service=service,
            log=log_name,
            build=builder,
            reset=False,
        )
        return subparser

    capture_parser = add_service(
        "capture", CaptureRouter, "change_envelopes", _build_capture_router
    )
    capture_parser.add_argument(
        "--publish-to", required=True, help=f"{_TOPIC_HELP}, or console"
    )

    mirror_parser = add_service(
        "mirror", TableMirror, "change_envelopes", _build_table_mirror
    )
    mirror_parser.add_argument(
        "--snapshot",
        metavar="FOLDER",
        help="first load the four source tables from here",
    )

    events_parser = add_service(
        "events", EventBuilder, "facet_changes", _build_event_builder
    )
    events_parser.add_argument(
        "--addresses",
        required=True,
        metavar="FILE",
        help="GeoJSON with one feature per line",
    )
    events_parser.add_argument(
        "--publish-to", required=True, help=f"{_TOPIC_HELP}, or console"
    )
    events_parser.add_argument(
        "--policy-url", help="the consent policy service; without it every user opts in"
    )
    events_parser.add_argument(
        "--policy-tasks",
        type=int,
        default=TASKS,
        help="how many tasks call the service at once",
    )
    events_parser.add_argument(
        "--reset",
        action="store_true",
        help="forget progress and state, and publish all again",
    )

    tables_parser = add_service(
        "tables", TableService, "business_events", _build_table_service
    )
    add_keyword_options(tables_parser, LatestTable)
    tables_parser.add_argument(
        "--marketing", action="store_true", help="also keep both marketing profiles"
    )
    tables_parser.add_argument(
        "--catalog",
        metavar="NAMESPACE",
        help="keep history and latest as Iceberg tables there",
    )
    tables_parser.add_argument(
        "--reset",
        action="store_true",
        help="empty the tables and forget progress first",
    )

    add_service("warehouse", Warehouse, "business_events", _build_standalone_service)

    active_parser = add_service(
        "active-users",
        metrics.ActiveUserEstimates,
        "user_activity",
        _build_active_user_estimates,
    )
    active_parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds user_preferences.parquet"
    )

    for name, (service, log_name) in _STANDALONE_SERVICES.items():
        add_service(name, service, log_name, _build_standalone_service)


def add_read_command(parser: ArgumentParser) -> None:
    parser.add_argument(
        "table",
        choices=_READABLE_TABLES,
        help="a table of the table service, or a service that has one",
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="as given to the service"
    )
    add_result_options(parser)
    parser.set_defaults(execute=_run_read)


def add_sql_command(parser: ArgumentParser) -> None:
    parser.add_argument(
        "statement", help="such as: SELECT * FROM user_domain.full_user_view"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="as given to the services"
    )
    add_result_options(parser)
    parser.set_defaults(execute=_run_sql)


def _run_service(spark: SparkSession, arguments: Namespace) -> None:
    source = _build_topic(
        spark, arguments.source, arguments.log, dict(arguments.source_option)
    )
    settings = StreamSettings(**get_keyword_args(arguments, StreamSettings))
    service = arguments.build(Workspace(spark, arguments.output), settings, arguments)
    if arguments.reset:
        report_superseded_folders(service.reset())
    if arguments.once:
        service.catch_up(source)
    else:
        service.start(source).awaitTermination()


def _run_read(spark: SparkSession, arguments: Namespace) -> None:
    save_or_show(
        _READABLE_TABLES[arguments.table](Workspace(spark, arguments.output)).read(),
        arguments,
    )


def _run_sql(spark: SparkSession, arguments: Namespace) -> None:
    for service in (Warehouse, TableMirror):
        service(Workspace(spark, arguments.output)).attach()
    save_or_show(spark.sql(arguments.statement), arguments)


def _build_topic(
    spark: SparkSession,
    location: str,
    log_name: str,
    options: Mapping[str, str] | None = None,
) -> FileTopic | KafkaTopic:
    if not location.startswith(_KAFKA_SCHEME):
        return FileTopic(spark, location, SCHEMAS[log_name], options)
    if log_name not in _KAFKA_LOGS:
        raise SystemExit(
            f"{log_name} has to be a folder; only {' and '.join(_KAFKA_LOGS)} can be Kafka topics."
        )
    servers, _, topics = location.removeprefix(_KAFKA_SCHEME).partition("/")
    return KafkaTopic(spark, servers, topics.split(","), options)


def _build_publisher(spark: SparkSession, location: str, log_name: str) -> Publisher:
    return (
        ConsoleTopic()
        if location == "console"
        else _build_topic(spark, location, log_name)
    )


def _build_standalone_service(
    workspace: Workspace, settings: StreamSettings, arguments: Namespace
) -> Service:
    return arguments.service(
        workspace, settings, **get_keyword_args(arguments, arguments.service)
    )


def _build_capture_router(
    workspace: Workspace, settings: StreamSettings, arguments: Namespace
) -> Service:
    publisher = _build_publisher(workspace.spark, arguments.publish_to, "facet_changes")
    return CaptureRouter(
        workspace, publisher, settings, **get_keyword_args(arguments, CaptureRouter)
    )


def _build_table_mirror(
    workspace: Workspace, settings: StreamSettings, arguments: Namespace
) -> Service:
    mirror = TableMirror(
        workspace, settings, **get_keyword_args(arguments, TableMirror)
    )
    if arguments.snapshot:
        mirror.load(read_facet_tables(workspace.spark, arguments.snapshot))
    mirror.attach()
    return mirror


def _build_event_builder(
    workspace: Workspace, settings: StreamSettings, arguments: Namespace
) -> Service:
    url = arguments.policy_url
    return EventBuilder(
        workspace,
        read_feature_lines(workspace.spark, arguments.addresses),
        _build_publisher(workspace.spark, arguments.publish_to, "business_events"),
        settings,
        policy=(
            make_live_policy(make_http_client(url), tasks=arguments.policy_tasks)
            if url
            else None
        ),
        **get_keyword_args(arguments, EventBuilder),
    )


def _build_table_service(
    workspace: Workspace, settings: StreamSettings, arguments: Namespace
) -> Service:
    latest_options = get_keyword_args(arguments, LatestTable)
    profile_tables = []
    if arguments.marketing:
        profile_tables = [
            MarketingTable(workspace, signed_ids=arguments.signed_ids),
            CampaignProfileTable(workspace),
        ]
    if not arguments.catalog:
        tables = [
            HistoryTable(workspace),
            LatestTable(workspace, followers=profile_tables, **latest_options),
        ]
    elif any(latest_options.values()):
        raise SystemExit(
            "The catalog's latest table always takes the last event; it has no other rules."
        )
    else:
        history = CatalogHistory(
            workspace.spark, f"{arguments.catalog}.{HistoryTable.name}"
        )
        tables = [
            history,
            CatalogLatest(workspace.spark, f"{arguments.catalog}.{LatestTable.name}"),
            *profile_tables,
        ]
    return TableService(workspace, tables, settings)


def _build_active_user_estimates(
    workspace: Workspace, settings: StreamSettings, arguments: Namespace
) -> Service:
    preferences_df = read_table(workspace.spark, arguments.data, "user_preferences")
    return metrics.ActiveUserEstimates(workspace, preferences_df, settings)
