"""Readers and writers for signal lines, signal files, labels, staged reads and outputs."""
