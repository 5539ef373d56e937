"""The command line: one command for each job that a scheduler would run against a lake."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartmill import catalog
from cartmill.datasets import COMMERCE_DATASETS, DATASETS, SESSIONS
from cartmill.functions.parsing import ALL_TIMESTAMP_FORMATS
from cartmill.ingest.api import ingest_append, ingest_by_content, ingest_saved_responses
from cartmill.ingest.files import ingest_landed_files
from cartmill.ingest.policies import StrictArrivalDedupPolicy
from cartmill.ingest.tables import LoadTables
from cartmill.ml import scoring, training
from cartmill.ml.features import add_visit_ids
from cartmill.profiling.visits import write_profile
from cartmill.runtime import build_session, checkpoint_dataframe
from cartmill.sources import landing
from cartmill.sources.folder import SCHEMAS, TableFolder
from cartmill.sources.lake import Lake
from cartmill.sources.paths import qualify_path
from cartmill.streaming.visits import score_request_stream
from cartmill.warehouse import lookup, views
from cartmill.warehouse.build import Warehouse, build_warehouse
from cartmill.warehouse.scripts import build_from_scripts
from cartmill.warehouse.star import FACT


def setup(lake: Lake, options: Namespace) -> DataFrame:
    """Create all tables that are absent, and list them."""
    if options.stored:
        catalog.bootstrap_from_existing(
            lake, TableFolder(lake.spark, options.stored).stored
        )
    else:
        catalog.ensure_tables(lake)
    return catalog.list_tables(lake)


def load_csv(lake: Lake, options: Namespace) -> DataFrame:
    """Load the CSV files of a folder that have not been dealt with yet."""
    dataset = DATASETS[options.dataset]
    policy = StrictArrivalDedupPolicy(dataset) if options.strict else None
    listing = landing.list_files(lake.spark, options.folder)
    report = ingest_landed_files(
        LoadTables(lake, dataset), listing, policy, dict(options.rename)
    )
    return report.orderBy("delivered_at", ascending=False)


def load_json(lake: Lake, options: Namespace) -> DataFrame:
    """Load saved API answers, each fetch whole or not at all."""
    tables = LoadTables(lake, DATASETS[options.dataset])
    listing = landing.list_files(lake.spark, options.path)
    forms = ALL_TIMESTAMP_FORMATS if options.any_time else None
    ingest = partial(
        ingest_by_content if options.by_content else ingest_append, forms=forms
    )
    report = ingest_saved_responses(
        tables, listing, ingest, options.fetched_at, options.lines
    )
    return report.orderBy("delivered_at", ascending=False)


def build(lake: Lake, options: Namespace) -> DataFrame:
    """Rebuild the warehouse from the loaded tables and publish its views."""
    warehouse = Warehouse(lake)
    source = catalog.final_tables_source(lake)
    if options.scripts:
        report = build_from_scripts(warehouse, source, options.scripts)
    else:
        report = build_warehouse(warehouse, source)
    views.register_views(warehouse)
    if conflicts := [row.table_name for row in report.collect() if row.key_conflicts]:
        raise SystemExit(f"Keys come more than once in: {', '.join(conflicts)}")
    return report


def report(lake: Lake, options: Namespace) -> DataFrame:
    """Answer a reporting view from the warehouse."""
    warehouse = Warehouse(lake)
    if not lake.spark.catalog.tableExists(f"{warehouse.namespace}.{options.view}"):
        views.register_views(warehouse)
    return views.read_view(warehouse, options.view)


def find(lake: Lake, options: Namespace) -> DataFrame:
    """Fetch the sales of one day, order, product or payment from the warehouse."""
    return lookup.filter_by_value(
        Warehouse(lake).table(FACT).read(), options.column, options.value
    )


def profile(lake: Lake, options: Namespace) -> DataFrame:
    """Write the profile tables of the loaded visits."""
    return write_profile(lake, _read_visits(lake))


def compare(lake: Lake, options: Namespace) -> DataFrame:
    """Fit all candidate models on the loaded visits and rank them."""
    return training.compare_models(lake, _read_visits(lake))


def train(lake: Lake, options: Namespace) -> DataFrame:
    """Fit the purchase model on the loaded visits, save it and report its test quality."""
    return training.train_purchase_model(
        lake, _read_visits(lake), training.model_path(lake)
    ).report


def explain(lake: Lake, options: Namespace) -> DataFrame:
    """Rank the features that matter most for a purchase."""
    return training.feature_importance(_read_visits(lake))


def score(lake: Lake, options: Namespace) -> DataFrame:
    """Answer the new requests in a folder of Parquet files, or every line in one of JSON Lines files."""
    aliases = {feature: sent for sent, feature in options.rename} or scoring.ALIASES
    if options.lines:
        return scoring.score_request_files(
            lake, options.folder, training.model_path(lake), aliases
        )
    requests = lake.spark.readStream.schema(SCHEMAS["score_requests"]).parquet(
        options.folder
    )
    return score_request_stream(lake, requests, training.model_path(lake), aliases)


def _read_visits(lake: Lake) -> DataFrame:
    return checkpoint_dataframe(add_visit_ids(LoadTables(lake, SESSIONS).rows()))


def _name_pair(text: str) -> tuple[str, str]:
    sent, own = text.rsplit("=", 1)
    return sent, own


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cartmill", description=__doc__)
    parser.add_argument(
        "--root", required=True, help="the folder or URI that holds the lake's tables"
    )
    parser.add_argument(
        "--suffix", default="", help="appended to the lake's namespaces in the catalog"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the whole result, as Parquet",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[Lake, Namespace], DataFrame]) -> ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    command(setup).add_argument(
        "--stored", metavar="FOLDER", help="take over the Parquet tables of this folder"
    )

    csv = command(load_csv)
    csv.add_argument("dataset", choices=DATASETS)
    csv.add_argument("folder")
    csv.add_argument(
        "--strict",
        action="store_true",
        help="trim keys, refuse unreadable integers, keep each arrival",
    )

    json = command(load_json)
    json.add_argument(
        "dataset", choices=[dataset.name for dataset in COMMERCE_DATASETS]
    )
    json.add_argument("path")
    json.add_argument(
        "--fetched-at",
        type=datetime.fromisoformat,
        help="take all files as one fetch of this time",
    )
    json.add_argument(
        "--lines",
        action="store_true",
        help="the files are JSON Lines instead of arrays",
    )
    json.add_argument(
        "--by-content",
        action="store_true",
        help="archive unchanged repeats instead of rejecting them",
    )
    json.add_argument(
        "--any-time", action="store_true", help="accept all four time forms"
    )

    command(build).add_argument(
        "--scripts",
        type=Path,
        metavar="FOLDER",
        help="build with these nine SQL scripts",
    )
    command(report).add_argument("view", choices=views.VIEWS)
    for run in (profile, compare, train, explain):
        command(run)

    search = command(find)
    search.add_argument("column", choices=lookup.LOOKUP_COLUMNS)
    search.add_argument("value")

    requests = command(score)
    requests.add_argument("folder")
    requests.add_argument(
        "--lines",
        action="store_true",
        help="the files are JSON Lines instead of Parquet",
    )
    for reader in (csv, requests):
        explanation = (
            "read the sender's field under one of our names; may be given many times"
        )
        reader.add_argument(
            "--rename",
            type=_name_pair,
            action="append",
            default=[],
            metavar="SENT=OWN",
            help=explanation,
        )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartmill").setLevel(logging.INFO)

    spark = spark or build_session()
    result = options.run(
        Lake(spark, qualify_path(spark, options.root), options.suffix), options
    )
    if options.output:
        result.write.parquet(options.output)
    result.show(options.show, truncate=False)
    return 0
