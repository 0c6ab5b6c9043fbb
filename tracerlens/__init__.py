"""tracerlens: graduate tracer survey analytics on Apache Spark.

Raw questionnaire exports go in; de-identified, deduplicated, recoded response
tables and the outcome, competency-gap, teaching-method, geography and
data-quality reports come out. Every operator is a lazy DataFrame
transformation built on Spark's public API.
"""

__version__ = "0.1.0"
