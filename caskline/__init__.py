"""Back-office analytics for wholesale distributors, on Apache Spark.

``functions``  column expressions: parsing, rounding, dates and aggregates
``operators``  business logic as DataFrame transformations
``sources``    readers for the input files and writers for the published outputs
``plans``      reports and jobs that take a session and an input directory
``streaming``  reports that update incrementally as invoice lines arrive
"""

__version__ = "0.1.0"
