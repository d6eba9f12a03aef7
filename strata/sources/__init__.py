"""Readers for extract tables and landed delta lines."""
