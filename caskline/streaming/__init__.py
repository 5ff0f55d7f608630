"""Streaming reports that update as invoice lines arrive, built from the same operators as the batch reports."""
