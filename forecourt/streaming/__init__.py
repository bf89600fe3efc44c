"""The speed layer: Structured Streaming jobs over the change log and the order and detail topics."""
