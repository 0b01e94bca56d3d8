"""Compositions of operators into jobs: full and incremental loads, and the
entry points that run one query from a folder of feeds."""
