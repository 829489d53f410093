"""Distributed graph, spatial and ordering operators, independent of the farm and hub domain model."""
