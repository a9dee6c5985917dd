"""Structured Streaming jobs. Each job reads its source as a stream with an explicit schema,
checkpoints under the session's checkpoint folder, and writes its output keyed by batch id
so that a batch replayed after a failure replaces its own output instead of adding to it."""
