"""Structured Streaming versions of the log ingest, status, liveness and hand-off jobs.

Each stream reads new files of its source folder with ``trigger(availableNow)``
(or any trigger a caller sets), processes every micro-batch with the batch
operators inside ``foreachBatch`` or keeps per-key state with
``applyInPandasWithState``, and checkpoints its progress so a restart
neither loses nor repeats work.
"""

from runscope.streaming import handoff, liveness, log_ingest, status

__all__ = ["handoff", "liveness", "log_ingest", "status"]
