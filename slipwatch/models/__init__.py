"""Predictive models trained on the export history and actual completion times."""
