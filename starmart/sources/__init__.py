"""I/O for file formats, declared input tables, warehouse layers and scratch space."""
