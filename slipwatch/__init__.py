"""Find rescheduled order lines that may miss their promised date, and notify the sales team."""

__version__ = "0.1.0"
