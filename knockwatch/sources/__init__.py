"""Readers and writers: tables, log files, landing folders, keyed tables and exports."""
