"""Readers and writers: lake tables, message feeds, exports."""
