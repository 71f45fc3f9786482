"""SQL building blocks for the reference queries that test the jobs.

The reference queries are plain SQL over the delivery tables (registered as
views under their table names) and state each result directly, without the
DataFrame code paths. They share these common table expressions.
"""

# Raw-zone events: latest version of each file, one row per id in it, plus
# the match id (the integer stem of the file name).
RAW_EVENTS_CTE = r"""
raw_events AS (
  SELECT DISTINCT ON (e.source_path, e.id) e.*,
         TRY_CAST(regexp_replace(regexp_extract(e.source_path, '[^/]*$'), '\.[^.]*$', '') AS BIGINT) AS match_id
  FROM match_event_rows e
  JOIN (SELECT source_path, max(delivered_at) AS latest FROM match_event_rows GROUP BY source_path) l
    ON e.source_path = l.source_path AND e.delivered_at = l.latest
)"""

# Current record of each match across all versions of all match files.
CURRENT_MATCHES_CTE = r"""
current_matches AS (
  SELECT * FROM match_records
  QUALIFY row_number() OVER (PARTITION BY match_id
                             ORDER BY delivered_at DESC, last_updated DESC, source_path DESC) = 1
)"""

PLAYED_MATCHES_CTE = CURRENT_MATCHES_CTE + r""",
played_matches AS (
  SELECT * FROM current_matches
  WHERE match_status = 'available' AND home_score IS NOT NULL AND away_score IS NOT NULL
)"""

GOAL_SQL = r"""(coalesce(e.shot.outcome.name = 'Goal', false) OR coalesce(e."type".name = 'Own Goal For', false))"""
CARD_SQL = r"""(e.foul_committed.card IS NOT NULL OR e.bad_behaviour.card IS NOT NULL)"""
