"""Ad hoc queries on the nested arrays and maps of loaded documents. All stored versions are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.cricket import parse_document_date
from scorebook.functions.lists import length_of
from scorebook.functions.text import extract_start_year, strip_json_punctuation
from scorebook.operators.reshape import flatten, flatten_map
from scorebook.plans.documents import explode_balls, concat_names
from scorebook.schemas.documents import VERSION_KEY
from scorebook.sources.inputs import Inputs


def match_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match day, with the raw date string from the document."""
    days = flatten(
        Inputs(spark, data_dir).documents(), "info.dates", "written", "day_no"
    )
    return days.select(*VERSION_KEY, "day_no", "written")


def document_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's first match date and season start year, where they can be parsed."""
    year = extract_start_year(F.col("info.season"))
    documents = Inputs(spark, data_dir).documents()
    return documents.select(
        *VERSION_KEY,
        parse_document_date().alias("match_date"),
        year.alias("season_year"),
    )


def squad_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed players per document and team."""
    squads = flatten_map(
        Inputs(spark, data_dir).documents(), "info.players", "squad", "team_no"
    )
    return squads.select(
        *VERSION_KEY,
        F.col("squad.key").alias("team"),
        length_of("squad.value").alias("players"),
    )


def winning_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that list each player in the winning squad."""
    squad = F.array_distinct(
        F.array_compact(F.try_element_at("info.players", "info.outcome.winner"))
    )
    winners = (
        Inputs(spark, data_dir)
        .documents()
        .select(F.explode(squad).alias("player_name"))
    )
    return winners.groupBy("player_name").agg(F.count("*").alias("wins"))


def punctuated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List player names that contain quotes or brackets, with the cleaned form that is stored."""
    player_names = F.flatten(F.array_compact(F.map_values("info.players")))
    names_df = (
        Inputs(spark, data_dir)
        .documents()
        .select(F.explode(player_names).alias("written"))
    )
    return (
        names_df.withColumn("stored", strip_json_punctuation("written"))
        .filter("stored <> written")
        .distinct()
    )


def standing_umpires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three umpires in each document. The warehouse keeps only two."""
    umpires = (
        F.get("info.officials.umpires", index).alias(f"umpire{index + 1}")
        for index in range(3)
    )
    return Inputs(spark, data_dir).documents().select(*VERSION_KEY, *umpires)


def shared_refereeing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents with multiple referees, concatenating the names as in the referee dimension."""
    referees = F.array_compact("info.officials.match_referees")
    multi_referee_docs = (
        Inputs(spark, data_dir).documents().filter(F.size(referees) > 1)
    )
    return multi_referee_docs.select(
        *VERSION_KEY, concat_names(referees).alias("referees")
    )


def toss_wordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per raw toss decision value, including its capitalised form."""
    by_decision = (
        Inputs(spark, data_dir)
        .documents()
        .groupBy(F.col("info.toss.decision").alias("written"))
    )
    return by_decision.agg(F.count("*").alias("documents")).withColumn(
        "capitalised", F.initcap("written")
    )


def balls_by_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count balls and sum runs by extra type. Balls without extras have a null type."""
    balls = explode_balls(Inputs(spark, data_dir).documents(["extras"]))
    extras = flatten_map(balls, "ball.extras", "extra", "extra_no", keep_empty=True)
    by_type = extras.groupBy(F.col("extra.key").alias("extra_type"))
    return by_type.agg(F.count("*").alias("balls"), F.sum("extra.value").alias("runs"))


def balls_by_dismissal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each kind of dismissal per over number. Balls without a wicket have a null kind."""
    balls = explode_balls(Inputs(spark, data_dir).documents(["wickets"]))
    wickets = flatten(balls, "ball.wickets", "wicket", "wicket_no", keep_empty=True)
    return wickets.groupBy("over_no", "wicket.kind").agg(F.count("*").alias("balls"))


def fielding_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fielder in a dismissal, with its innings, over, ball and wicket indices."""
    balls = explode_balls(Inputs(spark, data_dir).documents(["wickets"]))
    wickets = flatten(balls, "ball.wickets", "wicket", "wicket_no")
    fielders = flatten(wickets, "wicket.fielders", "fielder", "fielder_no")
    return fielders.select(
        *VERSION_KEY,
        "innings_no",
        "over_pos",
        "ball_no",
        "wicket_no",
        "fielder_no",
        "fielder.name",
    )
