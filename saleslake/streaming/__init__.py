"""Structured Streaming jobs over folders that landed files arrive in.

Each job reads a watched folder with a file source, keeps its progress in a
checkpoint folder, and writes through an exactly-once sink, so a restart from the
same checkpoint neither skips nor repeats input. `run_available` processes what
has arrived and stops, which suits scheduled runs; `start` keeps a query running.
"""
