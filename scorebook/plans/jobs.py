"""Jobs that build or maintain warehouse tables from a folder of input tables.

Each job returns rows read back from its output. It writes to the warehouse at ``root``, or to a new
warehouse in the session's shared scratch space if ``root`` is omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.concurrency import run_concurrently
from scorebook.functions.cricket import PLAYER_ROLES
from scorebook.functions.lists import length_of
from scorebook.functions.numbers import sum_or_zero
from scorebook.functions.variants import ANY_ARRAY_TYPE, ANY_OBJECT_TYPE
from scorebook.operators.constraints import profile_ids
from scorebook.operators.reshape import conform_to_schema, union_all
from scorebook.operators.updates import update_where
from scorebook.plans import (
    amendments,
    clean,
    dimensions,
    raw,
    repair,
    revisions,
    sheets,
    summaries,
)
from scorebook.plans.dashboard import summarize_team_seasons
from scorebook.plans.delivery_facts import (
    build_delivery_fact,
    build_corrected_delivery_fact,
)
from scorebook.plans.dimensions import Dimension, for_each_dimension, store_dimension
from scorebook.plans.documents import balls_in, explode_innings
from scorebook.plans.export import Export, RowCountError
from scorebook.plans.match_facts import dropped_matches, build_match_fact
from scorebook.plans.matches import (
    REPAIRS,
    clean_matches,
    clean_venues,
    label_playoffs,
    prepare_matches,
)
from scorebook.plans.refresh import refresh_star
from scorebook.plans.star import StarSources, audit_star, build_star_tables, write_star
from scorebook.plans.update import update_warehouse
from scorebook.plans.venue_merge import merge_report, merge_venues
from scorebook.schemas import audit
from scorebook.schemas.documents import DOCUMENT_KEY, LINEAGE_COLUMNS
from scorebook.schemas.inputs import VENUE_SHEETS
from scorebook.schemas.layers import (
    CLEAN_MATCHES,
    RAW_MATCHES,
    REJECTED_DOCUMENTS,
    UNLABELLED_MATCHES,
)
from scorebook.schemas.spec import TableSpec, bigints
from scorebook.schemas.star import (
    DELIVERY_FACT,
    MATCH_FACT,
    PLAYER_DIM,
    STAR_TABLES,
    TEAM_DIM,
    UNRESOLVED_DELIVERIES,
)
from scorebook.sources.csv_folders import read_csv, write_csv
from scorebook.sources.inputs import Inputs
from scorebook.sources.landing import read_landing
from scorebook.sources.literals import create_literal_df
from scorebook.sources.scratch import interim_table, new_scratch_path
from scorebook.sources.tables import Warehouse

# Incremental jobs first backfill data uploaded before this cutoff date, then run a catch-up load.
BACKFILL_UNTIL = "2016-01-01"

_CLEANED_COLUMNS = ("venue", "city", "tv_umpire")


def _is_backfill(until: str, timestamp_col: str = "stg_modified_ts") -> Column:
    return F.col(timestamp_col) < F.lit(until).cast("timestamp_ntz")


def raw_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Load every landed file into the raw table, and return the stored documents with their lineage.

    Files come from ``match_files`` by default, or from the plain and gzip files in the ``landing`` folder if given.
    """
    warehouse = Warehouse(spark, root)
    raw.load_files(
        (
            Inputs(spark, data_dir).files()
            if landing is None
            else read_landing(spark, landing)
        ),
        warehouse,
    )
    return warehouse.read(RAW_MATCHES).select(
        *LINEAGE_COLUMNS,
        length_of(F.col("info").try_cast(ANY_OBJECT_TYPE)).alias("info_keys"),
        length_of(F.col("innings").try_cast(ANY_ARRAY_TYPE)).alias("innings_count"),
    )


def raw_load_rejects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine the files and documents that cannot be loaded, so that they can be fixed and resent."""
    files_df = Inputs(spark, data_dir).files()
    rejected_df = Warehouse(spark, root).store(
        REJECTED_DOCUMENTS, lambda: raw.find_rejected_documents(files_df)
    )
    return rejected_df.selectExpr(
        "stg_file_name AS file_name",
        "stg_file_row_number AS file_row",
        "reason",
        "stg_modified_ts AS modified_ts",
    )


def raw_load_incremental(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    until: str = BACKFILL_UNTIL,
) -> DataFrame:
    """Backfill the raw table, catch up, and rerun to confirm idempotency; return one row per run."""
    warehouse = Warehouse(spark, root)
    files_df = Inputs(spark, data_dir).files()
    run_stats = [
        (
            run_no,
            *raw.load_new_files(batch_df, warehouse, trust_times=True),
            warehouse.read(RAW_MATCHES).count(),
        )
        for run_no, batch_df in enumerate(
            [files_df.filter(_is_backfill(until, "modified_ts")), files_df, files_df],
            start=1,
        )
    ]
    return create_literal_df(
        spark, bigints("run_no", *raw.LoadResult._fields, "table_rows"), run_stats
    )


def match_details_clean(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one flattened, numbered row of match attributes per raw document."""
    documents = Inputs(spark, data_dir).documents()
    table = Warehouse(spark, root).table(UNLABELLED_MATCHES)
    actual_count, expected_count = run_concurrently(
        spark,
        lambda: table.replace(clean.flatten_matches(clean.number_documents(documents))),
        documents.count,
    )
    if actual_count != expected_count:
        raise RowCountError(f"{expected_count} documents gave {actual_count} matches")
    return table.read()


def _write_detail_table(
    detail_table: clean.DetailTable, documents: DataFrame, warehouse: Warehouse
) -> DataFrame:
    clean.store_detail(
        clean.number_documents(documents, [detail_table]), detail_table, warehouse
    )
    return warehouse.read(detail_table.spec)


def player_roster_clean(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one numbered row per listed player, and quarantine rows missing a name or season year."""
    return _write_detail_table(
        clean.PLAYERS, Inputs(spark, data_dir).documents(), Warehouse(spark, root)
    )


def delivery_clean(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one row per ball, extra type and wicket, numbered in playing order; quarantine incomplete rows."""
    return _write_detail_table(
        clean.DELIVERIES, Inputs(spark, data_dir).documents(), Warehouse(spark, root)
    )


def clean_layer_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and audit all three clean tables, and return a per-match summary of their rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    clean.write_clean_tables(inputs.documents(), inputs.venue_rules(), warehouse)
    clean.audit_clean_tables(warehouse)
    return summaries.summarize_clean_layer_by_match(warehouse)


def match_innings_lookup(
    spark: SparkSession, data_dir: str, match_number: int = 4
) -> DataFrame:
    """Return the nested innings of the n-th match in playing order."""
    document_df = clean.get_document_by_match_number(
        Inputs(spark, data_dir).documents(), match_number
    )
    return explode_innings(document_df).select(
        "match_number",
        "stg_file_name",
        "innings_no",
        "one_innings.team",
        length_of("one_innings.overs").alias("over_count"),
        balls_in(F.col("one_innings")).alias("ball_count"),
        F.to_json("one_innings").alias("innings_json"),
    )


def _write_repaired_matches(
    matches: DataFrame, preserved_columns: Sequence[str], warehouse: Warehouse
) -> DataFrame:
    """Overwrite the clean matches, keeping stored values of ``preserved_columns`` so other updates are not lost."""
    table = warehouse.table(CLEAN_MATCHES)
    output_df = conform_to_schema(matches, CLEAN_MATCHES.columns)
    if table.segments():
        existing_df = table.read().select(
            "match_number", F.struct(*preserved_columns).alias("stored")
        )
        joined_df = output_df.join(existing_df, "match_number", "left")
        output_df = update_where(
            joined_df,
            F.isnotnull("stored"),
            {name: F.col("stored")[name] for name in preserved_columns},
        )
    table.replace(output_df)
    return table.read()


def playoff_labels(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the matches with playoff stage labels, preserving previously cleaned columns."""
    stored_df = _write_repaired_matches(
        label_playoffs(Inputs(spark, data_dir).headers()),
        _CLEANED_COLUMNS,
        Warehouse(spark, root),
    )
    return stored_df.select(
        "match_number", "event_name", "season", "season_match_number", "play_offs"
    )


def match_cleanup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the matches with TV umpires filled in and venues and cities standardized, preserving playoff labels."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    stored_df = _write_repaired_matches(
        clean_matches(inputs.headers(), inputs.venue_rules()), ["play_offs"], warehouse
    )
    return stored_df.select("match_number", *_CLEANED_COLUMNS)


def match_table_updates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the headers, add a column, and apply each repair as a separate update; return one row per changed value."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    warehouse.table(amendments.CHANGE_LOG).clear()
    warehouse.table(UNLABELLED_MATCHES).replace(inputs.headers())
    warehouse.table(UNLABELLED_MATCHES).add_column("play_offs", "string")
    for step_no in range(1, len(REPAIRS) + 1):
        amendments.apply_repair(step_no, inputs.venue_rules(), warehouse)
    return amendments.read_change_history(warehouse)


def team_dim(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the team dimension from both sides of each match, with a final ``NA`` member for matches with no winner."""
    return store_dimension(
        dimensions.TEAMS, Inputs(spark, data_dir).headers(), Warehouse(spark, root)
    )


def season_dim(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the season dimension using the full season labels."""
    return store_dimension(
        dimensions.SEASONS, Inputs(spark, data_dir).headers(), Warehouse(spark, root)
    )


def player_dim(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the player dimension, with one member per player, team and year."""
    return store_dimension(
        dimensions.PLAYERS, Inputs(spark, data_dir).players(), Warehouse(spark, root)
    )


def referee_dim(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the referee dimension. Referees who shared a match form a single member."""
    return store_dimension(
        dimensions.REFEREES, Inputs(spark, data_dir).headers(), Warehouse(spark, root)
    )


def tv_umpire_dim(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the TV umpire dimension, with ``NA`` for matches that had none."""
    return store_dimension(
        dimensions.TV_UMPIRES, Inputs(spark, data_dir).headers(), Warehouse(spark, root)
    )


def umpires_dim(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a single dimension for both on-field umpires."""
    return store_dimension(
        dimensions.UMPIRES, Inputs(spark, data_dir).headers(), Warehouse(spark, root)
    )


def match_type_dim(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the match type dimension."""
    return store_dimension(
        dimensions.MATCH_TYPES,
        Inputs(spark, data_dir).headers(),
        Warehouse(spark, root),
    )


def play_off_dim(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the playoff dimension from the labels present in the data."""
    matches = label_playoffs(Inputs(spark, data_dir).headers())
    return store_dimension(dimensions.STAGES, matches, Warehouse(spark, root))


def date_dim(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the date dimension, covering every day from the first match to the last."""
    return store_dimension(
        dimensions.DATES, Inputs(spark, data_dir).headers(), Warehouse(spark, root)
    )


def venue_dim(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the cleaned venues with empty descriptive attributes, and report those missing a name or city."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    matches = clean_venues(
        inputs.headers().select("venue", "city"), inputs.venue_rules()
    )
    venues_df, _ = run_concurrently(
        spark,
        lambda: store_dimension(dimensions.VENUES, matches, warehouse),
        lambda: warehouse.table(audit.INCOMPLETE_VENUES).replace(
            dimensions.incomplete_venues(matches)
        ),
    )
    return venues_df


def venue_dim_enrich(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append new venues to the dimension and enrich each venue from its latest sheet."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    raw_venues_df = inputs.headers().select("venue", "city").distinct()
    dimensions.extend_dimension(
        dimensions.VENUES, clean_venues(raw_venues_df, inputs.venue_rules()), warehouse
    )
    sheets.enrich_venues(inputs.venue_sheets(), warehouse)
    return warehouse.read(sheets.ENRICHED_VENUE_DIM)


def venue_member_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write venues and match facts without venue rules, then apply the rules; return one row per original venue."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    venue_spec = dimensions.VENUES.spec
    matches = interim_table(
        prepare_matches(inputs.headers(), inputs.venue_rules().filter("false"))
    )
    dimension_dfs = for_each_dimension(
        Dimension.build, dimensions.MATCH_DIMENSIONS, matches
    )
    old_venues_df = warehouse.store(venue_spec, lambda: dimension_dfs[venue_spec])
    old_facts_df = warehouse.store(
        MATCH_FACT,
        lambda: build_match_fact(matches, inputs.deliveries(), dimension_dfs),
    )
    merge_venues(inputs.venue_rules(), warehouse)
    return merge_report(old_venues_df, old_facts_df, warehouse)


def venue_sheet_typed_insert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert manually entered venue sheets into a typed table, counting the values that fail to parse."""
    warehouse = Warehouse(spark, root)
    sheets.insert_sheets(Inputs(spark, data_dir).venue_sheets(), warehouse)
    return warehouse.read(sheets.TYPED_SHEETS)


def player_dim_append(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    until: str = BACKFILL_UNTIL,
) -> DataFrame:
    """Backfill the player dimension, then extend it twice; return each member with the load that added it."""
    players_df = Inputs(spark, data_dir).players()
    warehouse = Warehouse(spark, root)
    for batch_df in (players_df.filter(_is_backfill(until)), players_df, players_df):
        dimensions.extend_dimension(dimensions.PLAYERS, batch_df, warehouse)
    table = warehouse.table(PLAYER_DIM)
    return union_all(
        dimensions.read_added_members(table, [load_no]).withColumn(
            "load_no", F.lit(load_no).cast("bigint")
        )
        for load_no in range(1, table.version() + 1)
    )


def match_fact(
    spark: SparkSession, data_dir: str, root: str | None = None, corrected: bool = False
) -> DataFrame:
    """Write the match fact table, and report the matches dropped from it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    matches = interim_table(prepare_matches(inputs.headers(), inputs.venue_rules()))
    deliveries_df = inputs.deliveries()
    dimension_dfs = for_each_dimension(
        Dimension.build, dimensions.MATCH_DIMENSIONS, matches
    )
    fact_df, _ = run_concurrently(
        spark,
        lambda: warehouse.store(
            MATCH_FACT,
            lambda: build_match_fact(matches, deliveries_df, dimension_dfs, corrected),
        ),
        lambda: warehouse.table(audit.DROPPED_MATCHES).replace(
            dropped_matches(matches, deliveries_df, dimension_dfs[TEAM_DIM])
        ),
    )
    return fact_df


def match_fact_corrected(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the match fact table with measures that count each over, ball, extra and wicket once."""
    return match_fact(spark, data_dir, root, corrected=True)


def delivery_fact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the delivery fact table, and record a row count reconciliation against the source deliveries."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    deliveries_df = inputs.deliveries()
    table = warehouse.table(DELIVERY_FACT)
    dimension_dfs = for_each_dimension(
        Dimension.build,
        dimensions.DELIVERY_DIMENSIONS,
        inputs.headers(),
        inputs.players(),
    )
    actual_count, expected_count = run_concurrently(
        spark,
        lambda: table.replace(build_delivery_fact(deliveries_df, dimension_dfs)),
        deliveries_df.count,
    )
    audit_rows = [
        (
            DELIVERY_FACT.name,
            expected_count,
            actual_count,
            actual_count - expected_count,
        )
    ]
    warehouse.table(audit.ROW_COUNTS).replace(
        create_literal_df(spark, audit.ROW_COUNTS.columns, audit_rows)
    )
    return table.read()


def delivery_fact_corrected(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the delivery fact table with team added to the player join key, and quarantine unmatched deliveries."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    headers_df = inputs.headers()
    table = warehouse.table(DELIVERY_FACT)
    dimension_dfs = for_each_dimension(
        Dimension.build, dimensions.DELIVERY_DIMENSIONS, headers_df, inputs.players()
    )
    table.replace(
        build_corrected_delivery_fact(inputs.deliveries(), headers_df, dimension_dfs),
        warehouse.table(UNRESOLVED_DELIVERIES),
    )
    return table.read()


def _stage_star_sources(
    inputs: Inputs, warehouse: Warehouse, predicate: Column
) -> StarSources:
    """Filter the inputs by ``predicate``, storing the prepared matches so a later refresh can detect changes."""
    headers_df = inputs.headers().filter(predicate)
    matches = warehouse.store(
        CLEAN_MATCHES, lambda: prepare_matches(headers_df, inputs.venue_rules())
    )
    return StarSources(
        matches,
        inputs.players().filter(predicate),
        inputs.deliveries().filter(predicate),
    )


def star_schema_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build, write and audit the ten dimensions and two fact tables; return row and id statistics per table."""
    warehouse = Warehouse(spark, root)
    sources = _stage_star_sources(Inputs(spark, data_dir), warehouse, F.lit(True))
    write_star(sources, warehouse)
    audit_star(sources, warehouse)
    return profile_ids(warehouse.read_all(STAR_TABLES))


def star_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    until: str = BACKFILL_UNTIL,
) -> DataFrame:
    """Backfill the star schema, refresh it with later rows while preserving ids, and return a per-match summary."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    write_star(_stage_star_sources(inputs, warehouse, _is_backfill(until)), warehouse)
    matches = prepare_matches(inputs.headers(), inputs.venue_rules())
    refresh_star(
        StarSources(matches, inputs.players(), inputs.deliveries()),
        ~_is_backfill(until),
        warehouse,
    )
    return summaries.summarize_star_by_match(warehouse)


def warehouse_incremental_update(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    until: str = BACKFILL_UNTIL,
) -> DataFrame:
    """Backfill all layers, then load only new and resent files; return a per-match summary of the star schema."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, root)
    files_df = inputs.files()
    resends_df = inputs.resends()
    latest_files_df = files_df.join(resends_df, "file_name", "left_anti").unionByName(
        resends_df
    )
    for batch_df in (
        files_df.filter(_is_backfill(until, "modified_ts")),
        latest_files_df,
    ):
        update_warehouse(batch_df, inputs.venue_rules(), warehouse)
    lineage_df = warehouse.read(CLEAN_MATCHES).selectExpr(
        "match_number AS match_id", *DOCUMENT_KEY
    )
    return lineage_df.join(summaries.summarize_star_by_match(warehouse), "match_id")


def _build_filtered_star(
    inputs: Inputs, predicate: Column | str = "true"
) -> dict[TableSpec, DataFrame]:
    matches = interim_table(
        prepare_matches(inputs.headers().filter(predicate), inputs.venue_rules())
    )
    return build_star_tables(
        StarSources(
            matches,
            inputs.players().filter(predicate),
            inputs.deliveries().filter(predicate),
        )
    )


def star_csv_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the twelve star schema tables as CSV; return one row of read-back statistics per table."""
    export = Export(spark, root)
    export.publish(_build_filtered_star(Inputs(spark, data_dir)))
    return export.receipts().drop("files", "fingerprint", "publication")


def export_republish(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    until: str = BACKFILL_UNTIL,
) -> DataFrame:
    """Publish the backfill tables, the full tables, then the backfill again; return one row per publication and table."""
    inputs = Inputs(spark, data_dir)
    export = Export(spark, root)
    backfill_tables, full_tables = run_concurrently(
        spark,
        lambda: _build_filtered_star(inputs, _is_backfill(until)),
        lambda: _build_filtered_star(inputs),
    )
    report_dfs = []
    for publish_no, tables in enumerate(
        (backfill_tables, full_tables, backfill_tables), start=1
    ):
        is_rewritten = (
            F.col("table_name").isin(export.publish(tables)).alias("rewritten")
        )
        profile_df = profile_ids({spec: export.read(spec) for spec in tables})
        report_dfs.append(
            interim_table(
                profile_df.select(
                    F.expr(f"{publish_no}L AS publish_no"), "*", is_rewritten
                )
            )
        )
    return union_all(report_dfs)


def dashboard_from_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the star schema, then compute the team-by-season dashboard from the CSV files alone."""
    export = Export(spark, root)
    export.publish(_build_filtered_star(Inputs(spark, data_dir)))
    return summarize_team_seasons(export.read)


def csv_round_trip(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the venue sheets to a new CSV folder and read them back, with every value unchanged."""
    output_dir = root or new_scratch_path(spark, "sheets")
    write_csv(Inputs(spark, data_dir).venue_sheets(), VENUE_SHEETS, output_dir)
    return read_csv(spark, VENUE_SHEETS, output_dir)


def match_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    until: str = BACKFILL_UNTIL,
) -> DataFrame:
    """Upsert the latest version of each document across a backfill, a catch-up load and a backfill replay."""
    documents = Inputs(spark, data_dir).documents()
    warehouse = Warehouse(spark, root)
    batches = {
        "backfill": documents.filter(_is_backfill(until)),
        "catch-up": documents.filter(~_is_backfill(until)),
    }
    for batch_name in ("backfill", "catch-up", "backfill"):
        revisions.merge_documents(batches[batch_name], warehouse, batch_name)
    merge_action = (
        F.when(F.col("updated_by") == "backfill", "kept")
        .when(F.col("inserted_by") == "backfill", "updated")
        .otherwise("inserted")
    )
    stored_df = warehouse.read(revisions.CURRENT_DOCUMENTS)
    return stored_df.select(
        *LINEAGE_COLUMNS,
        "meta.revision",
        "info.outcome.winner",
        "info.venue",
        merge_action.alias("merge_action"),
    )


def delivery_revision_replace(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    until: str = BACKFILL_UNTIL,
) -> DataFrame:
    """Backfill the ball-level table, then replace all rows of each document that was revised later."""
    documents = Inputs(spark, data_dir).documents([*PLAYER_ROLES, "runs", "wickets"])
    warehouse = Warehouse(spark, root)
    for batch_df in (
        documents.filter(_is_backfill(until)),
        documents.filter(~_is_backfill(until)),
    ):
        revisions.replace_revised_balls(batch_df, warehouse)
    return warehouse.read(revisions.CURRENT_BALLS)


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes between successive uploads of each document."""
    return revisions.diff_document_versions(Inputs(spark, data_dir).documents(["runs"]))


def season_repair_rewrite(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write deliveries partitioned by season and deduplicate them; return before and after statistics per season."""
    table = Warehouse(spark, root).table(repair.DELIVERIES_BY_SEASON)
    table.replace_partitions(Inputs(spark, data_dir).deliveries(), "season")
    before_df = table.read().groupBy("season").agg(F.count("*").alias("rows_before"))
    rewritten_seasons = repair.deduplicate_table(table)
    after_df = (
        table.read()
        .groupBy("season")
        .agg(
            F.count("*").alias("rows_after"),
            sum_or_zero("runs").alias("runs_after"),
            F.max("delivery_id").alias("max_delivery_id"),
        )
    )
    return before_df.join(after_df, "season").withColumn(
        "rewritten", F.col("season").isin(rewritten_seasons)
    )
