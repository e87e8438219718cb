"""Runnable jobs: sources wired to operators and sinks, taking (spark, folder)."""
