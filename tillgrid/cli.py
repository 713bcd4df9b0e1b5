"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tillgrid import files
from tillgrid.catalog import discover_queries
from tillgrid.errors import InvalidRunError, JobError
from tillgrid.features.builder import FeatureOptions
from tillgrid.forecasting.demand import (
    fit_boosted_trees,
    forecast_next_month,
    validate_model,
)
from tillgrid.forecasting.encoding_model import (
    EncodingModel,
    build_encoded_cells,
    score_request,
)
from tillgrid.forecasting.model_inputs import MODEL_FEATURES, model_cells
from tillgrid.forecasting.ridge import DEFAULT_PENALTY, fit_ridge
from tillgrid.forecasting.selection import compare_candidates, feature_importance
from tillgrid.operators.cleaning import normalize_date_separators
from tillgrid.plans.consolidation import (
    DATE_SEPARATORS,
    SALES_SOURCES,
    consolidate_sales,
)
from tillgrid.plans.enrich_job import enrich_sales
from tillgrid.plans.feature_job import Cleaning, FeatureRun, run_feature_job
from tillgrid.plans.history_job import run_history_job
from tillgrid.plans.late_sales import PanelStore
from tillgrid.plans.monthly_refresh import FeatureStore
from tillgrid.plans.profile_job import HEADLINE, run_profile_job
from tillgrid.profiling.validation import validate
from tillgrid.session import build_session
from tillgrid.sources.csv_files import TABLES_WITH_NAMES, CsvFolder
from tillgrid.sources.snapshots import DEFAULT_PREFIX
from tillgrid.sources.stored import write_table
from tillgrid.sources.tables import (
    HISTORY_TABLES,
    INPUT_TABLES,
    SCHEMAS,
    Inputs,
    read_inputs,
    read_raw_test_pairs,
    read_table,
)
from tillgrid.sources.uploads import load_uploads
from tillgrid.streaming import feed, sales, uploads
from tillgrid.streaming.job import StreamJob
from tillgrid.timeline import DEFAULT_TIMELINE, Timeline

STREAMS = {
    "uploads": uploads.UploadStream,
    "enriched-sales": feed.EnrichedSalesStream,
    "current-sales": feed.CurrentSalesStream,
    "shop-revenue": feed.ShopRevenueStream,
    "lateness": feed.FeedLatenessStream,
    "panel": sales.TrainingPanelStream,
    "shop-trend": sales.ShopDailyTrendStream,
    "pair-recency": sales.PairRecencyStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillgrid").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master, dict(args.conf)), args)
    except JobError as error:
        raise SystemExit(f"tillgrid: {error}") from error


def _run_features(spark: SparkSession, args: Namespace) -> None:
    """Build the train, validation and test feature tables."""
    snapshot_dir = args.snapshots or f"{args.output}/snapshots"
    run_args = (
        args.run_date,
        args.resume_from,
        args.steps,
        args.save_after,
        args.snapshot_prefix,
    )
    run = FeatureRun(args.output, snapshot_dir, *run_args)
    cleaning = Cleaning() if args.clean else None
    options = FeatureOptions(_timeline(args), leak_free=args.leak_free)
    for table in run_feature_job(_load_inputs(spark, args), run, options, cleaning):
        print(f"{args.output}/{table.table_name}")


def _run_history(spark: SparkSession, args: Namespace) -> None:
    """Build features for historical months only and audit them for nulls."""
    inputs = _load_inputs(spark, args, HISTORY_TABLES)
    result = run_history_job(inputs, args.output, FeatureOptions(_timeline(args)))
    write_table(result.features, args.output, "history_features")
    result.null_audit.show(len(result.features.columns), truncate=False)


def _run_enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich sales with item, category and shop attributes."""
    write_table(
        enrich_sales(_load_inputs(spark, args, HISTORY_TABLES)),
        args.output,
        "enriched_sales",
    )


def _run_profile(spark: SparkSession, args: Namespace) -> None:
    """Write the data profiling reports and show the summary metrics."""
    reports = run_profile_job(_load_inputs(spark, args), args.output, _timeline(args))
    reports[HEADLINE].show(vertical=True)


def _run_validate(spark: SparkSession, args: Namespace) -> None:
    """Count the input rows that fail each check."""
    report_df = validate(_load_inputs(spark, args), _timeline(args))
    write_table(report_df, args.output, "input_validation").show(truncate=False)


def _run_forecast(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a demand model on the last month, then forecast the test pairs."""
    timeline = _timeline(args)
    features = args.features
    fit_model = (
        fit_boosted_trees
        if args.model == "trees"
        else partial(fit_ridge, penalty=args.penalty)
    )
    cells_df = model_cells(_load_inputs(spark, args), timeline)
    validation = validate_model(cells_df, fit_model, features, timeline)
    write_table(validation.errors, args.output, "errors").show()
    forecast_next_month(cells_df, args.output, fit_model, features, timeline)


def _run_study(spark: SparkSession, args: Namespace) -> None:
    """Compare feature sets and regularization penalties, and rank features by importance."""
    timeline = _timeline(args)
    cells_df = model_cells(_load_inputs(spark, args, HISTORY_TABLES), timeline)
    write_table(
        feature_importance(cells_df, timeline=timeline),
        args.output,
        "feature_importance",
    )
    ranking_df = write_table(
        compare_candidates(cells_df, timeline=timeline), args.output, "candidates"
    )
    ranking_df.filter("chosen").show(truncate=False, vertical=True)


def _run_fit(spark: SparkSession, args: Namespace) -> None:
    """Fit the explainable linear model and save it under a run name."""
    timeline = _timeline(args)
    cells_df = build_encoded_cells(_load_inputs(spark, args, HISTORY_TABLES), timeline)
    EncodingModel.fit(cells_df, timeline=timeline).save(
        spark, args.output, args.run_name
    )


def _run_score(spark: SparkSession, args: Namespace) -> None:
    """Score the test pairs with a model saved in the output folder and explain the predictions."""
    model = EncodingModel.load(spark, args.output, args.run_name)
    inputs = _load_inputs(spark, args)
    scored_df = score_request(model, inputs.test_pairs, inputs, _timeline(args))
    write_table(scored_df, f"{args.output}/{args.run_name}", "forecast")


def _run_consolidate(spark: SparkSession, args: Namespace) -> None:
    """Consolidate the sales history, feed and uploads into one daily sales table."""
    if files.qualify_path(spark, args.input) == files.qualify_path(spark, args.output):
        raise InvalidRunError(
            "the output would replace the history that it is made from"
        )
    source_dfs = [read_table(spark, args.input, name) for name in SALES_SOURCES]
    consolidate_sales(*source_dfs, args.output, args.date_separators)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Add a closed month to the stored feature table."""
    store = FeatureStore(spark, args.output, FeatureOptions(_timeline(args)))
    write_features = store.create if args.create else store.add_month
    write_features(_load_inputs(spark, args, HISTORY_TABLES), args.block)


def _run_merge_late(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving and corrected sales into the stored training panel."""
    store = PanelStore(spark, args.output, _timeline(args))
    if args.create_from:
        store.create(
            spark.read.schema(SCHEMAS["daily_sales"]).parquet(args.create_from)
        )
    changes_df = store.merge(
        spark.read.schema(SCHEMAS["sales_feed"]).parquet(args.feed)
    )
    changes_df.groupBy("change_kind").count().show()


def _run_load_uploads(spark: SparkSession, args: Namespace) -> None:
    """Load raw uploads into a typed table and quarantine invalid lines."""
    load_uploads(
        spark.read.schema(SCHEMAS["sales_files"]).parquet(args.uploads), args.output
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table as Parquet files arrive in a folder."""
    job = _create_stream_job(spark, args)
    job.start(args.inbox, args.interval, args.files_per_batch).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query and write its result."""
    result_df = discover_queries()[args.name](spark, args.input)
    write_table(result_df, args.output, args.name).show()


def _create_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    job_class = STREAMS[args.job]
    if job_class is not feed.EnrichedSalesStream:
        return job_class(spark, args.output, _timeline(args))
    if not args.dimensions:
        raise InvalidRunError(f"{args.job} needs --dimensions")
    return job_class(spark, args.output, args.dimensions)


def _load_inputs(
    spark: SparkSession, args: Namespace, table_names: Sequence[str] = INPUT_TABLES
) -> Inputs:
    if args.format == "csv":
        csv_source = CsvFolder(args.input, dict(args.file), frozenset(args.multiline))
        inputs = csv_source.read(spark, table_names)
    else:
        inputs = read_inputs(spark, args.input, HISTORY_TABLES)
        if "test_pairs" in table_names:
            inputs = replace(inputs, test_pairs=read_raw_test_pairs(spark, args.input))
    return replace(
        inputs,
        daily_sales=normalize_date_separators(inputs.daily_sales, args.date_separators),
    )


def _timeline(args: Namespace) -> Timeline:
    return Timeline(args.months, args.warm_up, args.first_year)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    if not key or not value:
        raise ArgumentTypeError(f"expected a name, = and a value, not {text!r}")
    return key, value


def _parse_table_file(text: str) -> tuple[str, str]:
    table_name, file_name = _parse_key_value(text)
    if table_name not in INPUT_TABLES:
        raise ArgumentTypeError(
            f"expected TABLE=NAME with one of {', '.join(INPUT_TABLES)}"
        )
    return table_name, file_name


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillgrid")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    jobs = {
        "features": (_run_features, _add_input_options, _add_feature_options),
        "history": (_run_history, _add_input_options),
        "enrich": (_run_enrich, _add_input_options),
        "profile": (_run_profile, _add_input_options),
        "validate": (_run_validate, _add_input_options),
        "forecast": (_run_forecast, _add_input_options, _add_model_options),
        "study": (_run_study, _add_input_options),
        "fit": (_run_fit, _add_input_options, _add_run_options),
        "score": (_run_score, _add_input_options, _add_run_options),
        "consolidate": (_run_consolidate, _add_consolidation_options),
        "refresh": (_run_refresh, _add_input_options, _add_refresh_options),
        "merge-late": (_run_merge_late, _add_timeline_options, _add_merge_options),
        "load-uploads": (_run_load_uploads, _add_upload_options),
        "stream": (_stream, _add_timeline_options, _add_stream_options),
        "query": (_run_query, _add_query_options),
    }
    for name, (handler, *option_builders) in jobs.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in (_add_common_options, *option_builders):
            add_options(subparser)
    return parser


def _add_common_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--output", required=True, help="folder to write to")
    add("--master", help="Spark master; leave out under spark-submit")
    add(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="SETTING=VALUE",
    )


def _add_timeline_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--months",
        type=int,
        default=DEFAULT_TIMELINE.months,
        help="length of the history",
    )
    add(
        "--warm-up",
        type=int,
        default=DEFAULT_TIMELINE.warm_up,
        help="months that only feed lags",
    )
    add(
        "--first-year",
        type=int,
        default=DEFAULT_TIMELINE.first_year,
        help="year of block 0",
    )


def _add_input_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--input", required=True, help="folder of the input tables")
    add("--format", choices=["csv", "parquet"], default="csv")
    add(
        "--file",
        type=_parse_table_file,
        action="append",
        default=[],
        metavar="TABLE=NAME",
    )
    add(
        "--multiline",
        nargs="*",
        default=TABLES_WITH_NAMES,
        help="tables with breaks in values",
    )
    add(
        "--date-separators",
        nargs="+",
        default=(),
        help="what dates may have besides dots",
    )
    _add_timeline_options(parser)


def _add_feature_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--snapshots", help="folder for snapshots; by default inside the output folder")
    add(
        "--snapshot-prefix",
        default=DEFAULT_PREFIX,
        help="how the snapshots' names begin",
    )
    add("--run-date", type=date.fromisoformat, default=date.today())
    add(
        "--resume-from",
        type=int,
        default=0,
        metavar="STEP",
        help="start from this snapshot",
    )
    add(
        "--steps",
        type=int,
        nargs="+",
        metavar="STEP",
        help="steps to run; by default the rest",
    )
    add(
        "--save-after",
        type=int,
        nargs="+",
        default=(),
        metavar="STEP",
        help="snapshots to save",
    )
    add(
        "--leak-free",
        action="store_true",
        help="use no figure of a row's own or a later month",
    )
    add(
        "--clean",
        action="store_true",
        help="trim outliers and merge duplicate shops first",
    )


def _add_model_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--model", choices=["ridge", "trees"], default="ridge")
    add(
        "--features",
        nargs="+",
        choices=MODEL_FEATURES,
        default=MODEL_FEATURES,
        metavar="NAME",
    )
    add("--penalty", type=float, default=DEFAULT_PENALTY, help="of the ridge model")


def _add_run_options(parser: ArgumentParser) -> None:
    parser.add_argument("--run-name", required=True, help="names the model's folder")


def _add_consolidation_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--input", required=True, help="folder of the Parquet history, feed and uploads"
    )
    add("--date-separators", nargs="+", default=DATE_SEPARATORS)


def _add_refresh_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--block", type=int, required=True, help="the month that has closed")
    add(
        "--create",
        action="store_true",
        help="start the store with all months up to that one",
    )


def _add_merge_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--feed", required=True, help="Parquet table of postings")
    add(
        "--create-from",
        metavar="SALES",
        help="first store the panel of this Parquet table",
    )


def _add_upload_options(parser: ArgumentParser) -> None:
    parser.add_argument("--uploads", required=True, help="Parquet table of raw uploads")


def _add_stream_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("job", choices=STREAMS)
    add("--inbox", required=True, help="folder in which Parquet files arrive")
    add("--interval", help='keep running at this interval, such as "1 minute"')
    add("--files-per-batch", type=int)
    add("--dimensions", help="folder of the Parquet item, category and shop tables")


def _add_query_options(parser: ArgumentParser) -> None:
    queries = discover_queries()
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those below"
    )
    parser.add_argument("--input", required=True, help="folder of the Parquet tables")
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
