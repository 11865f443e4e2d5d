"""Spark jobs for labelled inspection records.

Ingest messy exports (typed tables, text exports, CSV lines, spreadsheet
uploads), clean and profile their columns, count and cross-tabulate
labels, prepare features, train and evaluate classifiers (flat, per
region, one-vs-rest, hierarchical), cluster records, project coordinates
and group regions with similar label distributions.
"""

__version__ = "0.1.0"
