"""Readers and writers: the message archive, cohort lists and text sinks."""
