"""Structured Streaming jobs. Each job takes a streaming DataFrame (from
``sources.messages.stream_kafka`` or a replay of landed files), a checkpoint folder given by
the caller, and a sink; it returns the started ``StreamingQuery``. The transformations are the
batch operators of ``larkspur.operators``, so a stream and a batch over the same records agree.
"""
