"""Batch entry points. Each reads tables, writes its outputs, and can be safely rerun or restarted."""
