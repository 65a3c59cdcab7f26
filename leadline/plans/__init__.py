"""End-to-end jobs that read source tables, write their outputs, then read back and return the main output.

Each takes a session, a source table directory, an output directory and the run date. Outputs
are versioned (see ``leadline.sources.versions``), so a rerun replaces them atomically and an
interrupted run leaves the previous versions readable.
"""
