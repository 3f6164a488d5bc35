"""Readers and writers for input tables, file formats, daily partitions, ledgers and state tables."""
