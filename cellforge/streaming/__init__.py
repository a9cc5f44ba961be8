"""Structured Streaming jobs over landing folders of Parquet files.

Every job reads its source folder with an explicit schema, keeps offsets and
state in a checkpoint folder, and writes each micro-batch through
``foreachBatch`` to its own ``batch_id=<n>`` folder with overwrite, so a
batch that is retried after a failure replaces its own output instead of
adding to it. A restart with the same checkpoint resumes after the last
committed batch. Readers in each module turn the batch folders into the
current result.
"""
