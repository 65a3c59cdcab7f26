"""Source table readers and result storage that stays consistent if a run is interrupted."""
