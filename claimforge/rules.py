"""Business constants of network reconciliation and the job defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Claim statuses that reconciliation skips: 4 is closed, 15 is missing information.
EXCLUDED_STATUSES = (4, 15)
# Result codes whose presence on a claim blocks detection and the insert step.
EXCLUDED_CODES = (1470, 1838, 1634)
# Override reason written by reconciliation for both network and level.
RECONCILIATION_REASON = 3
# Network level written with an override: networks 9, 10, 12 get level 2; 8, 11 level 1.
LEVEL_BY_NETWORK = ((9, 2), (10, 2), (12, 2), (8, 1), (11, 1))

DEFAULT_SINCE = dt.datetime(2025, 10, 24, 0, 0, 0)
DEFAULT_NOW = dt.datetime(2026, 6, 30, 12, 0, 0)
DEFAULT_USER = "svc_netrecon"
DEFAULT_CREDENTIAL = "svc_clear_cred"
DEFAULT_RUN_ID = "run-20260630"


@dataclass(frozen=True)
class Rules:
    """Constants of one reconciliation run; the defaults are the production ones."""

    excluded_statuses: tuple[int, ...] = EXCLUDED_STATUSES
    excluded_codes: tuple[int, ...] = EXCLUDED_CODES
    reason: int = RECONCILIATION_REASON
    level_by_network: tuple[tuple[int, int], ...] = LEVEL_BY_NETWORK
    # Apply the detection code test (no excluded code) to the update step too,
    # instead of the update's own test (at least one ordinary code).
    update_uses_exclusion: bool = False


DEFAULT_RULES = Rules()
