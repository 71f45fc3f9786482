"""Team sheets: raw lineup files to one flat table of players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.casts import to_int
from touchline.functions.paths import match_id_from_path
from touchline.plans.served_files import checked_json_files, write_flat_files
from touchline.session import read_table

LINEUP_FOLDER = "data/lineups/"

# Numbers are read as text, so that one bad value costs only itself.
TEAM_SHEETS = ("array<struct<team_id: string, team_name: string, "
               "lineup: array<struct<player_id: string, player_name: string, jersey_number: string>>>>")


def flat_lineups(files: DataFrame) -> DataFrame:
    """One row per player entry of valid lineup files, repeats kept.

    A number that is missing, malformed or out of range becomes NULL; names
    stay as they are. Teams without players give no row.
    """
    return (files
            .select(to_int(match_id_from_path(F.col("path"))).alias("match_id"),
                    F.explode(F.from_json("text", TEAM_SHEETS)).alias("team"))
            .select("match_id", "team", F.explode("team.lineup").alias("player"))
            .select("match_id", to_int(F.col("team.team_id")).alias("team_id"), "team.team_name",
                    to_int(F.col("player.player_id")).alias("player_id"), "player.player_name",
                    to_int(F.col("player.jersey_number")).alias("jersey_number")))


def lineups_etl(spark: SparkSession, tables_dir: str, target: str | None = None, rejected: str | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write the flat table of all players on team sheets; returns the written table."""
    files = checked_json_files(read_table(spark, tables_dir, "source_objects"), LINEUP_FOLDER)
    return write_flat_files(spark, files, flat_lineups, target, rejected, mode)
