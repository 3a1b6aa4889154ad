"""Structured Streaming ingestion of files arriving in a watched folder.

Each micro-batch is one load: it is cleaned exactly like a batch load and written as one
``batch_id`` partition with dynamic overwrite, and its ledger rows go to the same batch of the
ledger.  ``foreachBatch`` may replay a batch after a failure; the replay recomputes the same ids
(from the batches before it) and overwrites the same partitions, so every file is stored exactly
once.  The stream's own state is the file source's checkpoint.  No watermark is set: late rows
are stored and counted like any other.
"""
