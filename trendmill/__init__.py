"""Trend mining for multilingual news feeds, built on Spark DataFrames.

The package finds feed items that have not been mined yet, extracts and cleans
their text, resolves their language and publisher, reduces each item to noun,
verb, adjective and category lemmas, and reports talking points, rising terms,
coverage differences and blind spots on the resulting trend table.

Layout:

* ``sources``   - declared schemas and readers for the input tables.
* ``functions`` - column expressions and small per-row helpers.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - whole jobs that read tables from a folder and return results.
* ``streaming`` - Structured Streaming versions of the mining and counting jobs.
"""

__version__ = "0.1.0"
