"""The delivery report: the status, blocker and owner of each open order line.

Its columns are grouped into topics. Each topic module defines its lookups and the rules applied
to them, and ``topics.enrich_lines`` builds a DataFrame from the selected topics.
"""
