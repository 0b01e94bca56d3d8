"""launchlake: rocket-launch records as Spark jobs.

Raw launch-records feeds (rockets, cores, launch pads, landing pads, payloads,
missions, launches) are validated, normalized and stored as Parquet tables;
integrity audits, capacity-checked payload assignment, pad-counter maintenance
(batch and Structured Streaming) and reports run over those tables with
built-in DataFrame operations.
"""

__all__ = ["AS_OF"]

# The fixed point in time that plays the role of "now" when launches are
# counted on their pads and recent or upcoming launches are listed.
AS_OF = "2027-01-01 00:00:00"
