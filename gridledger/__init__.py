"""Turn archives of power-grid spreadsheet reports into analysis-ready tables with Spark."""

__version__ = "0.1.0"
