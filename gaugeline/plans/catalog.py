"""Registry of built-in jobs, keyed by name."""

import inspect

from gaugeline.plans import (
    fleet,
    learning,
    lifecycle,
    messages,
    readings,
    savepoints,
    streams,
)

JOBS = {
    name: job
    for module in (lifecycle, savepoints, messages, readings, streams, fleet, learning)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
