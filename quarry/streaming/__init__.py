"""Structured Streaming: sources (files, a replayable message log, brokers), jobs and sinks."""
