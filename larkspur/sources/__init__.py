"""Readers: text lines, delimited and JSON files, LibSVM, message logs, wide-column exports."""
