"""Runnable jobs: each takes a session and a folder of tables and returns a DataFrame.

Modules also hold DuckDB SQL stating what a job returns, used as a test oracle.
"""
