"""Readers and writers: table scans, text and JSON records, topic-shaped records,
replayable streams, user-written sources and labelled sinks."""
