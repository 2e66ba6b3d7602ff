"""Readers and writers for input tables, JSON, KML, CSV, HTML, stored tables and scratch space."""
