"""Analytical reports built on the stages of the order pipeline."""
