"""panelkit: cleaning, linking, profiling and modelling of per-season panel data on Spark.

The library turns raw export lines from two statistics providers into typed,
deduplicated panels, links them on a normalised name key, profiles their
measures and fits out-of-time regularised linear models. Every operator is a
function from DataFrames to DataFrames, so plans stay lazy and Catalyst sees
the whole job.
"""

__version__ = "0.1.0"
