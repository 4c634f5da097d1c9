"""tabprep: profiling, imputation, feature encoding and regression on Spark DataFrames.

Every operator takes and returns DataFrames (or small fitted objects whose size is
bounded by the number of columns), so the heavy work always runs as Spark jobs.
"""

__all__ = ["presets"]
