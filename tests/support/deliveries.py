"""Hand-written CSV test data and test helpers. All places, industries and values are synthetic."""

from __future__ import annotations

import itertools
import os
from pathlib import Path
from starload.schema import FEED_HEADERS

HEADER = ",".join(FEED_HEADERS.values())
LOOKUP_CSV = "longitude,name,latitude\n-70,Avon,45.0\n-71.5,Brel,46\n-73,Dun,48\n-74,Esk,49\n-75,Half,\n"


def list_parquet_files(table_path: str) -> dict[str, set[str]]:
    """Return the Parquet file names in each month partition of a table."""
    return {
        part.name: {path.name for path in part.glob("*.parquet")}
        for part in Path(table_path).glob("month=*")
    }


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def inject_crash(monkeypatch, target: object, method_name: str, after: bool) -> None:
    """Patch a method to raise :class:`SimulatedCrash`, calling the original first if ``after`` is true."""
    original = getattr(target, method_name)

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    monkeypatch.setattr(target, method_name, crash)
