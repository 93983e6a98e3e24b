"""Readers and writers: delimited files, message envelopes, event tables."""
