"""Data I/O: schemas, file formats, stored outputs and scratch space."""
