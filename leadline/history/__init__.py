"""Historical analysis of snapshots: changes, periods, backlogs and vendor performance."""
