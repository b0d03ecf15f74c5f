"""Whole jobs and reports.

``ingest``, ``replay`` and ``backfill`` run any kind of record through stages into sinks. The other
modules apply them to the order service's tables. Each of their jobs takes a session and the folder
that holds those tables. Jobs that write also take an ``output`` folder; see ``outputs``.
"""
