"""Dashboard result sets, one module per page.

As in the other report packages, each module defines DataFrame transformations first, followed by report
entry points that take a SparkSession and a folder containing either raw sources or a refreshed lake.
"""
