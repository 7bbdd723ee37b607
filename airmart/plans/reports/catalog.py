"""All reports by name."""

from __future__ import annotations

import inspect

from airmart.plans.reports import countries, cross, financials, listings, network, traffic

REPORT_MODULES = (traffic, financials, countries, cross, listings, network)


def available_reports() -> dict:
    out = {}
    for module in REPORT_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params and params[0] == "w":
                    out[name] = fn
    return out
