"""Generic building blocks used by several jobs."""
