"""The chain's standard run parameters.

Each report takes its parameters explicitly; these are the values the standard
runs in ``promolens.runs`` pass. ``as_of`` is the report day (the day after the
last day of data), never read from the clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class RunParams:
    as_of: dt.date = dt.date(2025, 7, 1)
    # The refresh of dominant stores before the one for ``as_of``.
    previous_refresh: dt.date = dt.date(2025, 6, 1)
    # Featured articles of the weekly campaign and of the older segment job.
    featured_articles: tuple[int, ...] = field(default_factory=lambda: tuple(range(100001, 100021)))
    kpi_month: str = "2025-05"
    offer_types: tuple[int, ...] = (10, 11, 12)
    business_unit: int = 2
    region_id: int = 3
    campaign: str = "flash 27"
    history_first_month: str = "2023-07"
    history_last_month: str = "2025-06"
    cohort_year: int = 2025
    response_since: dt.date = dt.date(2025, 1, 6)
    # Campaigns compared by median basket: events whose first start lies in this range.
    campaign_events_from: dt.date = dt.date(2025, 5, 1)
    campaign_events_to: dt.date = dt.date(2025, 6, 23)
    # Retrospective audience: SKUs promoted from this month, measured over it.
    retrospective_month: str = "2025-05"
    # Campaigns whose week has ended and that the report measures.
    measured_campaigns: tuple[str, ...] = ("FLASH 12", "FLASH 20")
    # Campaign rerun merged back into the ledger by the upsert check.
    rerun_campaign: str = "FLASH 12"


STANDARD = RunParams()
