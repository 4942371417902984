"""shopstat: web-shop analytics and statistical learning as Spark jobs.

Every job is a function from DataFrames (or a table folder) to a DataFrame.
Heavy work runs in Spark; only fixed-size summaries (model matrices, a
vocabulary, a tree ensemble) ever reach the driver.
"""

__version__ = "0.1.0"
