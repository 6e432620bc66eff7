"""Structured Streaming jobs.

Each job is an object with a directory for its checkpoints, state and outputs. `start` attaches it to a
message stream and `result` reads its stored output. Most jobs expect micro-batches that contain complete
batches in time order, which both `KafkaSource` and `Replay` provide. Each job has a companion function
that takes `(spark, data_dir)` and streams the archived input through it.
"""
