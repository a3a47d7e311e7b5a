"""The standard reporting period.

The scheduled report covers the 90 days before the close of the reporting
quarter, 2025-12-01. Every job also accepts its own ``as_of`` and ``days``.
"""

from __future__ import annotations

import datetime as dt

PERIOD_END = dt.date(2025, 12, 1)
PERIOD_DAYS = 90
