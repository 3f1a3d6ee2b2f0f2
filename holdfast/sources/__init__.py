"""Readers and writers: tables, CSV exports, JSON requests, reports and the model store."""
