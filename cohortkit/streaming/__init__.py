"""Restartable streaming jobs.

Each job reads files as they land, keeps its progress in a checkpoint folder
and writes every micro-batch through ``foreachBatch`` into a ``BatchTable``
folder named by the batch id, so a replayed micro-batch overwrites its own
output instead of adding rows twice.  Readers of these tables see only
complete batches.
"""
