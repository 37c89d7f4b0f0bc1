"""Skew-resistant primitives that keep tasks balanced when one key has a large share of the rows."""
