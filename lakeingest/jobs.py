"""Every job of the lake by name, each a function of (spark, source_dir) returning its result."""

from __future__ import annotations

from inspect import isfunction, signature

from lakeingest.plans import (
    complaints, delivery, etl, institutions, landing, matching, messages, quality, rankings, registry, reviews,
    scorecard,
)
from lakeingest.streaming import gate, replay
from lakeingest.streaming import jobs as streaming

MODULES = (complaints, delivery, etl, institutions, landing, matching, messages, quality, rankings, registry, reviews, scorecard, streaming, gate, replay)

JOBS = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if isfunction(function) and not name.startswith("_") and list(signature(function).parameters) == ["spark", "source_dir"]
}
# What the command line runs instead: a scheduler must see a failed gate.
SCHEDULED = {"gated_publish": quality.scheduled_publish}
