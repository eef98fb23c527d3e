"""Batch entry points. Each takes storage locations and is safe to rerun after an interruption."""
