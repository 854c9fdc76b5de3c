"""Registration of the table builders, which happens when their modules are imported."""

from __future__ import annotations

import importlib

BUILDER_MODULES = ("calendar", "dimensions", "facts", "incremental", "marts", "prospects", "trades")


def ensure_registered() -> None:
    """Import every module that registers table builders (idempotent)."""
    for name in BUILDER_MODULES:
        importlib.import_module(f"dimforge.plans.{name}")
