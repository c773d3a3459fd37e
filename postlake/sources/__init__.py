"""Readers and writers: input tables, uploaded sheets, exports, databases and stored tables."""
