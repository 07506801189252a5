"""lakekit: batch lakehouse toolkit on Spark DataFrames.

Ingests delimited text, nested JSON and Parquet into dated raw, trusted and
refined zones; cleans and flattens records; normalizes wide tables; builds
star schemas with stable keys; and answers ranking, distribution, cohort and
popularity questions. Every operator is a plain function over DataFrames so
Catalyst plans the whole job.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
