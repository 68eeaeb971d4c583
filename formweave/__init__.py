"""formweave: turn corpora of semi-structured booking forms into clean record tables with Spark.

The package is organised by role:

* ``sources``   - reading the file tree, decoding DOCX tables, reducing decoded PDF pages, writing outputs
* ``functions`` - column expressions for text cleaning and field post-processing
* ``operators`` - DataFrame operators: routing, table matching, positional cells, line tagging, records, reports
* ``plans``     - end-to-end jobs composed from the operators
* ``streaming`` - incremental versions of the extraction jobs
"""

__version__ = "0.1.0"
