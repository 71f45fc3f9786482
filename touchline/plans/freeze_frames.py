"""Player positions: raw freeze-frame files to one flat table of everyone seen at each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.casts import to_int
from touchline.functions.paths import match_id_from_path
from touchline.plans.served_files import checked_json_files, write_flat_files
from touchline.session import read_table

FRAME_FOLDER = "data/three-sixty/"

FRAMES = ("array<struct<event_uuid: string, visible_area: array<double>, freeze_frame: "
          "array<struct<teammate: boolean, actor: boolean, keeper: boolean, location: array<double>>>>>")


def flat_frames(files: DataFrame) -> DataFrame:
    """One row per player entry of valid freeze-frame files, repeats kept.

    ``player_no`` is the entry's place in its frame, from 1. A flag that the
    file leaves out is NULL, not false. Frames without players give no row.
    """
    return (files
            .select(to_int(match_id_from_path(F.col("path"))).alias("match_id"),
                    F.explode(F.from_json("text", FRAMES)).alias("frame"))
            .select("match_id", "frame", F.posexplode("frame.freeze_frame").alias("place", "player"))
            .select("match_id", "frame.event_uuid", (F.col("place") + 1).alias("player_no"),
                    "player.teammate", "player.actor", "player.keeper", "player.location", "frame.visible_area"))


def freeze_frames_etl(spark: SparkSession, tables_dir: str, target: str | None = None, rejected: str | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """Write the flat table of all players seen at events; returns the written table."""
    files = checked_json_files(read_table(spark, tables_dir, "source_objects"), FRAME_FOLDER)
    return write_flat_files(spark, files, flat_frames, target, rejected, mode)


FREEZE_FRAMES_ETL_SQL = r"""
WITH files AS (
  SELECT path, try(decode(content)) AS txt FROM source_objects
  WHERE starts_with(path, 'data/three-sixty/') AND ends_with(path, '.json')
), frames AS (
  SELECT path, unnest(from_json(txt::JSON, '[{"event_uuid": "VARCHAR", "visible_area": ["DOUBLE"], "freeze_frame":
    [{"teammate": "BOOLEAN", "actor": "BOOLEAN", "keeper": "BOOLEAN", "location": ["DOUBLE"]}]}]')) AS f
  FROM files WHERE coalesce(json_valid(txt) AND length(trim(txt)) > 0, false)
), players AS (
  SELECT path, f, unnest(f.freeze_frame) AS p, generate_subscripts(f.freeze_frame, 1) AS player_no FROM frames
)
SELECT TRY_CAST(regexp_extract(path, '([^/]*)\.[^.]*$', 1) AS INTEGER) AS match_id, f.event_uuid, player_no,
       p.teammate, p.actor, p.keeper, p.location, f.visible_area
FROM players
"""
