"""clicklens: clickstream and ad-click analytics on Spark DataFrames.

Operators (`clicklens.operators`) take and return DataFrames and never run
a job themselves; reports and jobs (`clicklens.plans`, `clicklens.streaming`)
read the input tables, compose operators and write results (`clicklens.sinks`).
"""
