"""Predictions and suggestions learnt from historical trial and curation data."""
