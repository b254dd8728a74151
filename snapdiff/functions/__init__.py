"""Scalar building blocks: column quoting, type reconciliation, rendering and labelling rules."""
