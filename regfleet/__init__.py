"""regfleet: Spark jobs for telemetry from fleets of register-based devices.

A register catalog (one JSON document per controller model) describes where
each value lives in a device's 16-bit register space and how to decode it.
The jobs in this package turn archived poll answers into decoded readings,
track each device's current state, build change feeds with a heartbeat,
keep wide history tables, explain status bits, and reconcile desired
settings with what the devices report.

Subpackages:
  sources    table schemas, readers and the catalog loader
  functions  column expressions: word decoding/encoding, status codes, text
  operators  DataFrame -> DataFrame transformations (the building blocks)
  plans      whole jobs over a folder of tables (reads, writes, reruns)
  streaming  Structured Streaming versions of the ingest, state and feeds
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
