"""claimforge: Spark jobs for health-claims operations data.

The package detects and repairs provider-network mismatches on claim lines,
turns work queues and claim batches into command outboxes (in batch or with
Structured Streaming), loads and profiles uploaded delimited files, checks
result-amount deliveries against their table contract, formats per-claim
extracts and reports on the job catalogue of the database agent.

Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions, so Catalyst plans and distributes all of the work.
"""

__version__ = "0.1.0"
