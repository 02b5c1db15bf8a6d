"""Runnable jobs: read a data folder, build a plan, write or return a table."""
