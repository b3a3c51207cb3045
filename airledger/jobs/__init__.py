"""Multi-step jobs that take their inputs as DataFrames and write tables under an output folder."""
