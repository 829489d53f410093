"""Runtime utilities for task sizing, NumPy interop and intermediate storage."""
