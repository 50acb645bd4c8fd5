"""Find jobs by name: every public `(spark, base_dir) -> DataFrame` function of
the plan and streaming modules."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

_MODULES = [
    "versionline.plans.merges",
    "versionline.plans.profiles",
    "versionline.plans.audits",
    "versionline.plans.snapshots",
    "versionline.plans.deliveries",
    "versionline.plans.facts",
    "versionline.plans.feed",
    "versionline.plans.estimates",
    "versionline.plans.households",
    "versionline.plans.lineage",
    "versionline.plans.places",
    "versionline.plans.retraction",
    "versionline.plans.star",
    "versionline.plans.sequential",
    "versionline.plans.upkeep",
    "versionline.streaming.events",
    "versionline.streaming.feed",
]


def _jobs_of(module) -> dict[str, Callable]:
    out = {}
    for name, fn in vars(module).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base_dir"]:
            out[name] = fn
    return out


def jobs() -> dict[str, Callable]:
    """All jobs, by name."""
    out: dict[str, Callable] = {}
    for m in _MODULES:
        out.update(_jobs_of(importlib.import_module(m)))
    return dict(sorted(out.items()))


def find_job(name: str) -> Callable:
    """The job called `name`."""
    found = jobs()
    if name not in found:
        raise KeyError(f"no job {name!r}; known jobs: {', '.join(found)}")
    return found[name]
