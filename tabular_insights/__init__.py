"""Business-table analytics on Spark.

Segmentation, propensity scoring, regression, causal effect estimation,
marketing-mix modelling with budget allocation and KPI driver analysis,
plus reversible masking and scaling of the input tables.  Every operator
takes and returns Spark DataFrames; fitted state is small (moments,
centres, coefficients) and everything proportional to the data stays in
Spark.
"""

__all__ = ["session"]
