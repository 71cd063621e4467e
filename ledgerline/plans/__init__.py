"""Execution plan helpers: size-checked broadcasts, shuffle reuse and materialization."""
