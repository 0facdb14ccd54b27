"""Jobs over the event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlab.operators import events as ev
from pitchlab.session import output_path
from pitchlab.sources.store import Store, table_path


def remove_repeated_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored event with the number of times its match was loaded, and whether it is a repeat.

    Writes the event tables without the repeats.
    """
    store = Store(spark, folder)
    path = output_path(spark, "events")
    marked = f"{path}/marked.parquet"
    ev.mark_repeated_events(store.match_event_base, store.shot_events, store.card_events).write.parquet(marked)
    marked = spark.read.parquet(marked)
    repeats = marked.filter("is_repeat").select("event_id")
    for name in ("match_event_base", "shot_events", "card_events"):
        store.table(name).join(repeats, "event_id", "left_anti").write.parquet(table_path(path, name))
    return marked


REMOVE_REPEATED_EVENTS_SQL = """
WITH alike AS (
    SELECT b.event_id, b.match_id, b.event_type = 'shot' AS is_shot,
           row_number() OVER (g ORDER BY b.event_id) AS place,
           count(*) OVER g AS size
    FROM match_event_base b
    LEFT JOIN shot_events s USING (event_id)
    LEFT JOIN card_events c USING (event_id)
    WINDOW g AS (PARTITION BY b.match_id, b.minute, b.event_type, b.team_id, b.player_id, s.shot_outcome, s.xg, s.xgot,
                 s.player_coord_x, s.player_coord_y, s.added_time, c.card_type, c.reason)
), loads AS (
    SELECT match_id, is_shot, list_reduce(list(size), lambda a, b: gcd(a, b)) AS loads
    FROM alike GROUP BY match_id, is_shot
)
SELECT event_id, match_id, loads::BIGINT AS loads, place > size / loads AS is_repeat
FROM alike JOIN loads USING (match_id, is_shot)
"""
