"""Reading and writing at the edges: fixed table schemas, batch and stream
readers, and idempotent file sinks."""
