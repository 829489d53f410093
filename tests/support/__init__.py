"""Test helpers: synthetic inputs, brute-force reference implementations and result comparisons."""
