"""Type casting and validation of input rows, and data quality reports."""
