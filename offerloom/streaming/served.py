"""Resolve the single publication that a stream maintains in the serving table."""

from __future__ import annotations

from datetime import datetime

from offerloom.plans.run import Run
from offerloom.sources.serving import Publication
from offerloom.sources.tables import Commit


def resolve_stream_publication(run: Run, state: Commit, version: str) -> Publication:
    """Return the stream's publication, pinned to the first batch's run time regardless of the config on restart.

    A batch updates the publication before committing its own state. If the stream stops in between, the batch is
    replayed and writes the same rows for the same users, so the update is idempotent.
    """
    run_time = state.notes.setdefault("run_time", run.config.run_time.isoformat())
    return Publication(version, datetime.fromisoformat(run_time))
