"""Predefined runs of every job and report on an export, as functions of `(spark, folder)`.

An export is read-only (see `trendlake.sources.export`), so a run that writes tables uses an isolated lake in
scratch space and reads its result back from there. That makes these runs a safe way to try a job on real data.
The `.sql` files next to the runs define the expected results, and the tests compare the two.
"""
