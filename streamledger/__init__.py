"""streamledger: ingest JSON event streams into keyed state, a message ledger and dead letters on Spark.

Records from several offset-addressed topics are decoded by their topic's spec,
validated, fingerprinted, merged into per-session state, logged once in a raw
message ledger, and sent with a stable reason code to a dead-letter table when
they cannot be stored. The same DataFrame operators serve batch backfills and
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
