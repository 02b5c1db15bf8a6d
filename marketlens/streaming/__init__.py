"""Incremental jobs on Structured Streaming.

Inputs arrive as appended files; results are kept current in changelog
tables written by ``foreachBatch``. Progress (offsets and operator state)
lives in the shared checkpoint folder, so a restart resumes without losing or
double counting rows.
"""
