"""Combines the report and timeline to measure how late each open line is at its current step."""
