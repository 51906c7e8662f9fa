"""Readers that load files and topics as DataFrames of messages."""
