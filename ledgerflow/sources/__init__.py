"""Readers: tables, topics, record files and statement workbooks."""
