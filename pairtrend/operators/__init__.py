"""DataFrame operators of the signal jobs; each takes and returns DataFrames."""
