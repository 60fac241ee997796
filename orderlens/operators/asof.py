"""As-of selection: what happened first on or after, or last before, an anchor.

``first_on_or_after`` and ``last_before`` pair each keyed event with its
key's anchor time (a member's join date, say) and keep the events at the
earliest qualifying time (or latest earlier time). All events at that time
are kept, so ties and repeated rows survive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import rows_at_group_extreme


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def first_on_or_after(events: DataFrame, anchors: DataFrame, key, event_time: str,
                      anchor_time: str) -> DataFrame:
    """Events at the earliest ``event_time`` >= the key's ``anchor_time``."""
    keys = _keys(key)
    paired = events.join(anchors, keys).where(F.col(event_time) >= F.col(anchor_time))
    return rows_at_group_extreme(paired, keys, event_time, largest=False)


def last_before(events: DataFrame, anchors: DataFrame, key, event_time: str,
                anchor_time: str) -> DataFrame:
    """Events at the latest ``event_time`` strictly < the key's ``anchor_time``."""
    keys = _keys(key)
    paired = events.join(anchors, keys).where(F.col(event_time) < F.col(anchor_time))
    return rows_at_group_extreme(paired, keys, event_time, largest=True)
