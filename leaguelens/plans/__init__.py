"""Runnable jobs. Each takes a session and the folder holding the landed tables,
reads whole tables, and returns its result as a DataFrame; jobs that store
tables, models or files write them to the session's workspace."""
