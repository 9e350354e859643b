"""Deterministic load-test data of any size, with fault injection to exercise the cleaning rules."""
