"""Readers and writers: flight tables, raw CSV lines, prediction files and models."""
