"""Rerunnable batch jobs with side effects: each takes paths and writes its results."""
